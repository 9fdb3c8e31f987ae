"""Detect benchmark passages in a corpus to keep evaluation data out of the training set.

Word windows (n-grams) from the benchmark items are the patterns of a broadcast Wu-Manber index.
Documents are searched map-side and never shuffled. A benchmark that is too large for one
broadcast is split into chunks, with one pass over the corpus per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, xxhash64

from lagline.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    span_lists,
    to_lists,
)
from lagline.llm.frames import (
    SPANS,
    fold_materialized,
    materialize,
    wrap_row,
    with_text_columns,
    with_exclusive_prefix_sums,
)
from lagline.llm.texts import NOT_ALPHANUMERIC, split_words, text_bytes
from lagline.llm.wu_manber import WuManber

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The search tables are about 15 times as large.
PORTION_BYTES = 8 << 20

_ITEM_BYTES = 16


class BenchmarkIndex:
    """A search index over benchmark word windows, built from a table of `item_id` and `text`.

    Words are dictionary-encoded, so comparisons are exact. Each window length has its own matcher,
    so that a short item doesn't reduce the shift distances for all the others.
    """

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        words, offsets = split_words(items["text"], NOT_ALPHANUMERIC)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()
        word_counts = np.diff(offsets)
        window_lengths = np.minimum(word_counts, window_words)
        self._searches = []
        for length in np.unique(window_lengths[window_lengths > 0]):
            selected = np.flatnonzero(window_lengths == length)
            counts = word_counts[selected] - length + 1
            all_windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
            windows = all_windows[concat_ranges(offsets[selected], counts)]
            item_idx = np.repeat(selected, counts)
            order = np.lexsort(windows.T)
            windows = windows[order]
            item_idx = item_idx[order]
            is_new_window = run_start_mask(*windows.T)
            is_new_pair = is_new_window | run_start_mask(item_idx)
            posting_offsets = np.flatnonzero(
                np.append(is_new_window[is_new_pair], True)
            )
            self._searches.append(
                (
                    WuManber(windows[is_new_window]),
                    item_idx[is_new_pair],
                    posting_offsets,
                )
            )

    def search(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield match starts, match ends and (text, item) index pairs for each window length."""
        symbols = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        for matcher, postings, posting_offsets in self._searches:
            starts, pattern_idx = matcher.search(symbols)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= offsets[text_idx + 1]
            starts = starts[in_bounds]
            text_idx, pattern_idx = divmod(
                np.unique((text_idx * len(posting_offsets) + pattern_idx)[in_bounds]),
                len(posting_offsets),
            )
            item_counts = (
                posting_offsets[pattern_idx + 1] - posting_offsets[pattern_idx]
            )
            item_idx = postings[
                concat_ranges(posting_offsets[pattern_idx], item_counts)
            ]
            yield starts, starts + matcher.length, np.repeat(
                text_idx, item_counts
            ), item_idx

    def add_hits(
        self, texts: pa.Array, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> list:
        """Return the `find_benchmark_passages` columns, merged with hits from earlier chunks."""
        words, offsets = split_words(texts, NOT_ALPHANUMERIC)
        text_starts = offsets[pc.list_parent_indices(spans).to_numpy()]
        previous_bounds = [
            text_starts + bound.to_numpy() for bound in spans.flatten().flatten()
        ]
        hits = [
            (*previous_bounds, text_starts[:0], text_starts[:0]),
            *self.search(words, offsets),
        ]
        starts, ends, text_idx, items = map(np.concatenate, zip(*hits))

        starts, ends = merge_spans(starts, ends, offsets)
        n_hit = segment_sums(ends - starts, np.searchsorted(starts, offsets))
        text_idx = np.concatenate(
            [pc.list_parent_indices(item_ids).to_numpy(), text_idx]
        )
        items = pa.concat_arrays([item_ids.flatten(), self.item_ids.take(items)])
        pairs = pa.table({"text": text_idx, "item": items}).drop_null()
        pairs = pairs.group_by(["text", "item"], use_threads=False).aggregate([])
        pairs = pairs.sort_by([("text", "ascending"), ("item", "ascending")])
        list_offsets = lengths_to_offsets(
            np.bincount(pairs["text"].to_numpy(), minlength=len(texts))
        )
        matched_ids = to_lists(pairs["item"].combine_chunks(), list_offsets)
        return [np.diff(offsets), n_hit, span_lists(starts, ends, offsets), matched_ids]


def _split_benchmark(benchmark: DataFrame, portion_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more chunks of at most `portion_bytes` plus one item."""
    items = benchmark.select("item_id", text_bytes().alias("text"))
    with_sizes = items.withColumn("size", F.length("text") + _ITEM_BYTES)
    if (with_sizes.agg(F.sum("size")).first()[0] or 0) <= portion_bytes:
        return [items]
    with_offsets = with_exclusive_prefix_sums(
        with_sizes, [], [xxhash64("text")], before="size"
    )
    chunked = materialize(
        with_offsets.withColumn("portion", expr(f"before div {portion_bytes}"))
    )
    chunk_ids = [
        chunk_id for (chunk_id,) in chunked.select("portion").distinct().collect()
    ]
    return [
        chunked.filter(col("portion") == chunk_id).select(*items.columns)
        for chunk_id in chunk_ids
    ]


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """Annotate documents with their matches against a benchmark of `item_id` and `text` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or all words of a shorter item. Adds `n_words`,
    `n_hit` (the number of words covered by a matching window), `hit_spans` (maximal runs of those
    words, as word positions `[start, end)`) and the sorted, distinct `item_ids` that matched.
    These replace any existing columns with the same names.

    Null and empty texts in either input have no words. An item with a null ID still matches but is
    omitted from `item_ids`. Duplicate items count once, and duplicate documents each get a result.
    An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    sc = documents.sparkSession.sparkContext
    ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words long, n_hit long, hit_spans {SPANS}, item_ids {ids_type}"

    def search_chunk(df: DataFrame, chunk: DataFrame) -> DataFrame:
        index = sc.broadcast(BenchmarkIndex(chunk.toArrow(), window_words))
        previous_hits = col("hit_spans"), col("item_ids")
        return with_text_columns(
            df, lambda *args: index.value.add_hits(*args), schema, *previous_hits
        )

    empty_hits = {"hit_spans": array().cast(SPANS), "item_ids": array().cast(ids_type)}
    *chunks, last_chunk = _split_benchmark(benchmark, portion_bytes)
    return search_chunk(
        fold_materialized(documents.withColumns(empty_hits), search_chunk, chunks),
        last_chunk,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop documents matched by `find_benchmark_passages` and return the rest unchanged."""
    wrapped = documents.select(wrap_row(), "text")
    annotated = find_benchmark_passages(wrapped, benchmark, **search_options)
    return annotated.filter("n_hit = 0").select("row.*")
