"""Utilities for storing text batches as flat UTF-8 byte arrays and splitting them into words."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from lagline.llm.arrays import span_hashes

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Per-row overhead when sizing slices, so that empty texts also count toward the limit.
_ROW_BYTES = 64


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_bytes(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield row slices of about `size` bytes each, without splitting any row."""
    cum_bytes = offsets + _ROW_BYTES * np.arange(len(offsets))
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(cum_bytes, cum_bytes[start] + size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words and return the words and per-text offsets."""
    data, offsets = flatten(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_interior = np.zeros(len(in_word) + 1, bool)
    is_interior[1:-1] = in_word[1:] & in_word[:-1]
    is_interior[offsets] = False
    is_start = in_word & ~is_interior[:-1]
    word_bytes = raw.lower().translate(None, separators)
    words = unflatten(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    data, offsets = flatten(strings)
    return span_hashes(data, offsets[:-1], np.diff(offsets))
