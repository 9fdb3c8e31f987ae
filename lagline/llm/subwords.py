"""Subword encoding from a `tokenizers` file, cached so each distinct segment is encoded once."""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lagline.llm.arrays import from_lists
from lagline.llm.texts import flatten, slice_by_bytes, unflatten

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# An encoder evicts the newer half of its cache when the segments and their ids exceed this size.
CACHE_BYTES = 32 << 20

# `tokenizers` needs about 100 bytes of memory per input byte in a single encode call.
_ENCODE_BATCH_BYTES = 256 << 10

_LETTER = 1
_OTHER_ASCII = 2
_SPACE = 4
_VISIBLE = 8
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    (byte < 128) * (_LETTER if chr(byte).isalpha() else _OTHER_ASCII)
    | (byte == 32) * _SPACE
    | (byte > 32 and byte not in _WHITESPACE_LEAD_BYTES) * _VISIBLE
    for byte in range(256)
)

# Matches a space followed by ASCII or Latin-1 letters, as UTF-8 bytes.
_SPACE_PREFIXED_WORD_PATTERN = r"^ (?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_IS_VISIBLE_BYTE = np.array(
    [chr(byte).isprintable() and byte != 32 for byte in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_VISIBLE_BYTE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE_BYTE)
).astype("<u2")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def vocabulary_size(definition: str) -> int:
    """Return the tokenizer's highest token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


class SubwordEncoder:
    """Caching encoder that matches the tokenizer's full-text output, without adding special tokens.

    A plain byte-level tokenizer always splits before a space followed by a visible character, and
    between an ASCII letter and an ASCII non-letter. Splitting texts at these boundaries and caching
    each segment's ids avoids most of the work. Texts are encoded unsplit if they contain one of the
    tokenizer's added tokens, or if the tokenizer is of any other type.
    """

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._memo_bytes = memo_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self.vocabulary_size = vocabulary_size(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 byte strings and return the concatenated token ids and per-text offsets."""
        data, offsets = flatten(texts)
        bounds = self._cuts(texts, data, offsets)
        segments = unflatten(data, bounds).dictionary_encode()
        ids, segment_offsets = from_lists(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return ids, segment_offsets[np.searchsorted(bounds, offsets)]

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the split positions that no token can span, including all text boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            left, right = byte_classes[:-1], byte_classes[1:]
            is_boundary[1:-1] = (left & _LETTER > 0) & (right & _OTHER_ASCII > 0)
            is_prefix_space = (left & _SPACE > 0) & (right & _VISIBLE > 0)
            is_prefix_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
            is_boundary[:-2] |= is_prefix_space
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct segments, encoding and caching any cache misses."""
        # Probe with the cached segments so the hash table is only as large as the batch.
        matches = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            segments.take(misses), _SPACE_PREFIXED_WORD_PATTERN
        ).to_numpy(False)
        words = misses[is_word & self._can_cut]
        others = misses[~(is_word & self._can_cut)]
        cache_indices[np.concatenate([words, others])] = len(self._pieces) + np.arange(
            len(misses)
        )
        words = segments.take(words)
        others = segments.take(others)
        cache_keys = pa.concat_arrays([self._pieces, words, others])
        ids = pa.concat_arrays([self._ids, self._merge(words), *self._tokenize(others)])
        n_cached = len(cache_keys)
        while (
            n_cached
            and cache_keys[:n_cached].nbytes + ids[:n_cached].nbytes > self._memo_bytes
        ):
            n_cached //= 2
        self._pieces, self._ids = cache_keys[:n_cached], ids[:n_cached]
        return ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode segments that need no pre-tokenization by applying the merge rules directly."""
        data, offsets = flatten(words)
        chars = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        bounds = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        ids = [
            [token.id for token in tokenize(chars[a:b])]
            for a, b in zip(bounds, bounds[1:])
        ]
        return pa.array(ids, self._ids.type)

    def _tokenize(self, segments: pa.Array) -> list[pa.ListArray]:
        encoded = []
        for chunk in slice_by_bytes(flatten(segments)[1], _ENCODE_BATCH_BYTES):
            strings = [
                raw.decode(errors="replace") for raw in segments[chunk].to_numpy(False)
            ]
            batch = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            encoded.append(
                pa.array([encoding.ids for encoding in batch], self._ids.type)
            )
        return encoded


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(
            re.search(r"[^\w ]", token["content"])
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> SubwordEncoder:
    """Return the per-process encoder for a tokenizer, so its cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return SubwordEncoder(definition)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each concatenated sequence and return the new ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
