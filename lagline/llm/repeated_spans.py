"""Exact substring deduplication across documents using depth-limited suffix sorting.

Sorting all suffixes by their first 50 bytes groups identical windows, and only those from each
group's earliest document are kept. To avoid shuffling every suffix, windows are partitioned by
*minimizer*: the minimum hash of the shorter substrings in the window. Identical windows have the
same minimizer, and adjacent windows usually share one, so they are shuffled together as a *run*
that is only slightly larger than its text.

1. Count minimizers across the corpus. One that occurs only once can't be in a duplicate window.
2. Shuffle the runs of all other minimizers into buckets and radix sort their suffixes.
3. Send the duplicate windows back to their source blocks and remove them from the text.

To prevent bucket skew, windows with a very common minimizer are first sorted within their block.
Only one representative per group is shuffled, partitioned by a hash of the entire window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lagline.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    sliding_uint64,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    span_hashes,
    span_lists,
)
from lagline.llm.blocks import (
    BLOCK_BYTES,
    MIN_BUCKETS,
    Blocks,
    KeyCounter,
    map_buckets,
    iter_rows,
    unpack_messages,
    pack_messages,
    read_message_column,
    unpack,
)
from lagline.llm.frames import SPANS, map_batches, scratch_tables, materialize, wrap_row
from lagline.llm.radix_sort import sort_suffixes
from lagline.llm.texts import flatten, slice_by_bytes, text_bytes, unflatten

WINDOW_BYTES = 50

# Minimizers with more runs than this are deduplicated per block and partitioned by window hash.
COMMON_RUNS = 8192

_RUN_WINDOWS = 64
_SCAN_BYTES = 1 << 15
_SORT_BATCH_SIZE = 1 << 21
_TEXT_BYTES_PER_BUCKET = 1 << 20
# Spark's built-in shuffle compression saves little on short, unrelated text fragments.
_CODEC = pa.Codec("zstd")
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1")])
_REMOVAL_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4")])
_RESULT_TYPES = {"n_bytes": "long", "removed_spans": SPANS, "kept": "binary"}


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, where k is about half the window length."""
    words = sliding_uint64(data)
    n_words = max(window // 16, 1)
    kgram_bytes = min(8 * n_words, window)
    n_kgrams = len(data) - kgram_bytes + 1
    hashes = (words[:n_kgrams] & BYTE_MASKS[min(kgram_bytes, 8)]) * GOLDEN_GAMMA
    for word_index in range(1, n_words):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[8 * word_index :][:n_kgrams]
        hashes *= GOLDEN_GAMMA
    covered = 1
    kgrams_per_window = window - kgram_bytes + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _build_window_runs(
    rows: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group all windows in a block's texts into runs, and return the runs and their minimizers."""
    data, offsets = flatten(rows["text"])
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    n_windows = max(len(data) - window + 1, 0)
    starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for base in range(0, n_windows, _SCAN_BYTES):
        hashes = _compute_minimizers(
            data[base : base + _SCAN_BYTES + window - 1], window
        )
        run_starts = np.flatnonzero(
            run_start_mask(hashes) | is_boundary[base : base + len(hashes)]
        )
        starts.append(base + run_starts)
        minimizers.append(hashes[run_starts])
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)

    # Split long runs, since periodic text has the same minimizer throughout.
    n_splits = -(-np.diff(starts, append=n_windows) // _RUN_WINDOWS)
    starts = np.repeat(starts, n_splits) + _RUN_WINDOWS * concat_ranges(0, n_splits)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_ids = rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()[row_indices]
    runs = _to_structured_array(
        _RUN_DTYPE, doc_ids, starts, np.diff(starts, append=n_windows)
    )
    in_bounds = starts < start_limits[row_indices]
    return runs[in_bounds], mix64(np.repeat(minimizers, n_splits)[in_bounds])


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


class _WindowGroups:
    """Groups of identical windows from a set of runs. All arrays are in sorted window order."""

    def __init__(
        self, data: np.ndarray, runs: np.ndarray, starts: np.ndarray, window: int
    ):
        counts = runs["windows"].astype(np.int64)
        positions = concat_ranges(starts, counts)
        order, is_group_start = sort_suffixes(data, positions, window)
        self.starts = positions[order]
        self.doc_ids = np.repeat(runs["doc_id"], counts)[order]
        self.group = np.cumsum(is_group_start) - 1
        min_doc_ids = np.minimum.reduceat(self.doc_ids, np.flatnonzero(is_group_start))
        self.is_repeat = self.doc_ids > min_doc_ids[self.group]

    def delegates(self) -> np.ndarray:
        """Return one representative window from each group's earliest document, as a run."""
        originals = np.flatnonzero(~self.is_repeat)
        originals = originals[run_start_mask(self.group[originals])]
        masked_starts = np.where(self.is_repeat, np.iinfo(np.int64).max, self.starts)
        starts = np.minimum.reduceat(
            masked_starts, np.flatnonzero(run_start_mask(self.group))
        )
        return _to_structured_array(_RUN_DTYPE, self.doc_ids[originals], starts, 1)


@dataclass(frozen=True)
class _SpanDedupTasks:
    """Per-block and per-bucket deduplication steps that run on the executors."""

    window: int
    common_runs: int
    census: KeyCounter
    buckets: int

    def count_anchors(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct minimizers and their run counts."""
        return np.unique(_build_window_runs(rows, self.window)[1], return_counts=True)

    def _sort_locally(
        self, data: np.ndarray, runs: np.ndarray
    ) -> Iterator[_WindowGroups]:
        for chunk in slice_by_bytes(
            lengths_to_offsets(runs["windows"]), _SORT_BATCH_SIZE
        ):
            yield _WindowGroups(data, runs[chunk], runs["start"][chunk], self.window)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition candidate duplicate runs and their text into buckets by minimizer."""
        for block in iter_rows(batches):
            (rows,) = unpack(block["content"])
            data = flatten(rows["text"])[0]
            runs, minimizers = _build_window_runs(rows, self.window)
            global_counts = self.census.totals(minimizers, block["mail"])
            is_common = global_counts > self.common_runs
            is_shared = (global_counts > 1) & ~is_common

            local_groups = self._sort_locally(data, runs[is_common])
            deduped = np.concatenate(
                [runs[:0], *(groups.delegates() for groups in local_groups)]
            )
            hashes = span_hashes(
                data, deduped["start"], np.full(len(deduped), self.window)
            )
            candidates = np.concatenate([runs[is_shared], deduped])
            bucket_ids = np.concatenate([minimizers[is_shared], hashes]) % np.uint64(
                self.buckets
            )
            buckets, packed = pack_messages(bucket_ids, runs=candidates)

            candidates, message_ids = unpack_messages(packed["runs"], _RUN_DTYPE)
            lengths = self._lengths(candidates)
            bounds = lengths_to_offsets(lengths)[
                np.searchsorted(message_ids, np.arange(len(buckets) + 1))
            ]
            texts = unflatten(
                _concat_spans(data, candidates["start"], lengths), bounds
            ).to_pylist()
            packed["text"] = pa.array(
                [_CODEC.compress(text, True) for text in texts], pa.binary()
            )
            # Attach the common runs to the first message so they are returned with the response.
            common_bytes = runs[is_common].tobytes()
            packed["common"] = unflatten(
                common_bytes, np.minimum(bounds, 1) * len(common_bytes)
            )
            block_ids = np.full(len(buckets), block["block"])
            yield pa.record_batch({"bucket": buckets, "block": block_ids, **packed})

    def _lengths(self, runs: np.ndarray) -> np.ndarray:
        return runs["windows"].astype(np.int64) + self.window - 1

    def judge(self, bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        """Sort a bucket's suffixes and emit the duplicate windows for each source block."""
        runs, message_ids = unpack_messages(bucket["runs"], _RUN_DTYPE)
        offsets = lengths_to_offsets(self._lengths(runs))
        data = np.frombuffer(
            _CODEC.decompress(flatten(bucket["text"])[0], offsets[-1]), np.uint8
        )
        groups = _WindowGroups(data, runs, offsets[:-1], self.window)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[groups.starts[groups.is_repeat]] = True
        starts, ends = _mask_to_spans(is_duplicate, offsets)
        run_ids = np.searchsorted(offsets, starts, "right") - 1
        removals = _to_structured_array(
            _REMOVAL_DTYPE,
            runs["start"][run_ids] + starts - offsets[run_ids],
            ends - starts,
        )
        bounds = (
            np.searchsorted(message_ids[run_ids], np.arange(len(bucket) + 1))
            * _REMOVAL_DTYPE.itemsize
        )
        responses = bucket.append_column("lost", unflatten(removals, bounds))
        has_payload = (np.diff(bounds) > 0) | (
            pc.binary_length(bucket["common"]).to_numpy() > 0
        )
        yield from responses.select(["block", "common", "lost"]).filter(
            has_payload
        ).to_batches()

    def cut(self, messages: list[dict], rows: pa.RecordBatch) -> list:
        """Remove the bytes covered by duplicate windows from a block's texts."""
        data, offsets = flatten(rows["text"])
        removals = read_message_column(messages, "lost", _REMOVAL_DTYPE)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[concat_ranges(removals["start"], removals["windows"])] = True
        for groups in self._sort_locally(
            data, read_message_column(messages, "common", _RUN_DTYPE)
        ):
            is_duplicate_group = is_duplicate[groups.delegates()["start"]]
            is_duplicate[groups.starts] = (
                groups.is_repeat | is_duplicate_group[groups.group]
            )

        starts, ends = _mask_to_spans(is_duplicate, offsets)
        starts, ends = merge_spans(starts, ends + self.window - 1, offsets)
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, offsets)
        ]
        deduped_texts = unflatten(data[keep_mask], offsets - removed_before)
        return [np.diff(offsets), span_lists(starts, ends, offsets), deduped_texts]


def _concat_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate short spans of `data` into one array."""
    max_length = lengths.max(initial=1)
    padded = np.concatenate([data, np.zeros(max_length, np.uint8)])
    spans = np.lib.stride_tricks.sliding_window_view(padded, max_length)[starts]
    return spans[np.arange(max_length) < lengths[:, None]]


def _mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each span of consecutive true values, splitting at `offsets`."""
    is_interior = np.zeros(len(mask) + 1, bool)
    is_interior[1:-1] = mask[1:] & mask[:-1]
    is_interior[offsets] = False
    return (
        np.flatnonzero(mask & ~is_interior[:-1]),
        np.flatnonzero(mask & ~is_interior[1:]) + 1,
    )


def remove_repeated_spans(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    common_runs: int = COMMON_RUNS,
) -> DataFrame:
    """Remove every byte window that also occurs in a document with a smaller `doc_id`.

    `text` is replaced by `n_bytes`, its UTF-8 length; `removed_spans`, the maximal removed byte
    ranges as [`start`, `end`); and `kept`, the remaining bytes, which may end mid-character.
    Existing columns with those names are overwritten, and all others pass through.

    Windows are matched against the original input and never cross document boundaries. Repeats
    within a single document are kept. Null text is treated as empty, and text shorter than a window
    is unchanged. Rows with the same `doc_id` are not deduplicated against each other, and null ids
    sort last. Empty input produces empty output.
    """
    if window_bytes < 1:
        raise ValueError("A window needs at least one byte")
    passthrough = wrap_row().dropFields("text").alias("row")
    rows = documents.select(
        passthrough, col("doc_id").cast("long"), text_bytes().alias("text")
    )
    blocks = Blocks(rows, materialize, block_bytes)
    # The minimizer changes about four times per window length.
    counter = KeyCounter(
        4 * blocks.text_bytes // (window_bytes + 4), at_least=2, key_type=np.uint32
    )
    n_buckets = blocks.text_bytes // _TEXT_BYTES_PER_BUCKET + MIN_BUCKETS
    tasks = _SpanDedupTasks(window_bytes, common_runs, counter, n_buckets)

    with scratch_tables() as store:
        with_counts = blocks.with_mail(
            store(counter.count(blocks, tasks.count_anchors))
        )
        message_schema = (
            "bucket long, block long, runs binary, text binary, common binary"
        )
        candidates = map_batches(with_counts, tasks.deal, message_schema)
        removals = materialize(
            map_buckets(
                candidates, tasks.judge, "block long, common binary, lost binary"
            )
        )
    return blocks.with_results(removals, tasks.cut, _RESULT_TYPES)
