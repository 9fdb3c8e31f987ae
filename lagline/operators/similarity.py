"""Jaccard similarity search over word sets within a group, without an all-pairs comparison.

Similarity is exact but computed only within *buckets*, and a task processes at most one *tile* of a
bucket at a time. A small group is a single bucket. Large groups are split with MinHash LSH (Broder,
1997): a set is assigned one bucket per band, keyed by its minimum word hashes under several hash
functions. Identical sets share every bucket, and similar sets share at least one with high
probability. Band length grows with group size, so false-positive collisions per set don't increase.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, xxhash64

from lagline.operators.execution import materialize, spread, with_column_no_pushdown
from lagline.operators.grouping import null_safe_join, union_by_name

TILE = 1024
# False-negative rate for a pair exactly at the threshold; it drops quickly above the threshold.
MISS_RATE = 0.01
# Bands are sized so that a set collides with about one other set of this similarity per band.
_BASELINE_SIMILARITY = 0.2
# Per matrix multiplication: the minimum sets that justify the overhead, and the maximum words.
_SETS_PER_MATMUL = 128
_WORDS_PER_MATMUL = 2048

_SET_COLUMNS = ("group_id", "set_id", "words")


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, tile_size: int = TILE
) -> DataFrame:
    """Return `group_id`, `set_id`, `partner_id` and `similarity`, at least once per matched set.

    In `sets`, the two ids must be strings that form a unique key, and `words` must be an array of
    distinct values.

    Buckets larger than a tile usually consist of near-duplicates. The first pass compares sets
    within their own tile, which matches such clusters in linear time. The second pass compares
    unmatched sets with every tile of their bucket, so no set with a match in its bucket is missed.
    """
    group_sizes = sets.groupBy("group_id").agg(count("*").alias("group_sets"))
    large_groups = materialize(group_sizes.filter(col("group_sets") > tile_size))
    small_group_sets = sets.join(large_groups, "group_id", "left_anti").selectExpr(
        *_SET_COLUMNS, "xxhash64(group_id) AS tile", "true AS seeks"
    )
    if large_groups.isEmpty():
        return _find_best_matches_in_tiles(small_group_sets, threshold)

    bucketed_sets = materialize(
        assign_lsh_buckets(
            spread(null_safe_join(sets, large_groups, ["group_id"])), threshold
        )
    )
    tile_counts = bucketed_sets.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    oversized_buckets = materialize(tile_counts.filter("tiles > 1"))
    tiled_sets = (
        bucketed_sets.join(oversized_buckets, "bucket", "left")
        .withColumn("home", expr("pmod(xxhash64(set_id), coalesce(tiles, 1))"))
        .selectExpr("*", "xxhash64(bucket, home) AS tile", "true AS seeks")
    )
    first_pass = _find_best_matches_in_tiles(
        union_by_name(small_group_sets, tiled_sets), threshold
    )
    if oversized_buckets.isEmpty():
        return first_pass
    matches = materialize(first_pass)
    second_pass_tiles = _visits(tiled_sets.filter("tiles > 1"), matches, tile_size)
    return union_by_name(
        matches, _find_best_matches_in_tiles(second_pass_tiles, threshold)
    )


def _visits(tiled_sets: DataFrame, matches: DataFrame, tile_size: int) -> DataFrame:
    """Build second-pass tiles: each tile-sized batch of unmatched sets with each tile of its bucket."""
    tiled_sets = materialize(tiled_sets)
    unmatched_sets = materialize(
        tiled_sets.join(matches, ["group_id", "set_id"], "left_anti")
    )
    batch_counts = materialize(
        unmatched_sets.groupBy("bucket").agg(
            ceil(count("*") / tile_size).alias("parties")
        )
    )
    query_sets = unmatched_sets.join(batch_counts, "bucket").selectExpr(
        *_SET_COLUMNS,
        "bucket",
        "seeks",
        "pmod(xxhash64(set_id), parties) AS party",
        "explode(sequence(0, tiles - 1)) AS home",
    )
    candidate_sets = tiled_sets.join(batch_counts, "bucket").selectExpr(
        *_SET_COLUMNS,
        "bucket",
        "false AS seeks",
        "home",
        "explode(sequence(0, parties - 1)) AS party",
    )
    return union_by_name(query_sets, candidate_sets).withColumn(
        "tile", xxhash64("bucket", "home", "party")
    )


def assign_lsh_buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and LSH `bucket`. The `group_sets` column must hold the group size."""
    band_length_expr = f"greatest(int(ceil(ln(group_sets) / -ln({_BASELINE_SIMILARITY}))), 1) AS length"
    collision_prob_expr = f"least(pow({float(threshold)}, length), 0.999)"
    band_expr = f"explode(sequence(1, int(ceil(ln({MISS_RATE}) / ln(1 - {collision_prob_expr}))))) AS band"
    minhash_expr = "n -> array_min(transform(hashes, word -> xxhash64(word, band, n)))"
    bucket_expr = (
        f"xxhash64(group_id, transform(sequence(1, length), {minhash_expr})) AS bucket"
    )
    hashed_sets = with_column_no_pushdown(
        sets, "hashes", expr("transform(words, word -> xxhash64(word))")
    )
    return (
        hashed_sets.selectExpr("*", band_length_expr)
        .selectExpr("*", band_expr)
        .selectExpr(*_SET_COLUMNS, bucket_expr)
    )


def _find_best_matches_in_tiles(
    tiled_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the best match in its `tile` for each query set (`seeks`), if it meets the threshold."""
    min_similarity = float(threshold)

    def count_shared_words(
        word_lists: pa.ListArray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Count the words each query set shares with each set, skipping words that occur only once."""
        set_indices = pc.list_parent_indices(word_lists).to_numpy()
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(word_ids) > 1
        compact_ids = np.where(is_repeated, np.cumsum(is_repeated) - 1, -1)[word_ids]
        chunk_ids, col_indices = np.divmod(compact_ids, _WORDS_PER_MATMUL)
        shared_counts = np.zeros((len(query_indices), len(word_lists)), np.float32)
        for chunk_mask in (
            chunk_ids == n for n in range(chunk_ids.max(initial=-1) + 1)
        ):
            term_matrix = np.zeros(
                (len(word_lists), col_indices[chunk_mask].max() + 1), np.float32
            )
            term_matrix[set_indices[chunk_mask], col_indices[chunk_mask]] = 1
            shared_counts += term_matrix[query_indices] @ term_matrix.T
        return shared_counts

    def compare_sets(sets: pa.Table) -> list[pa.RecordBatch]:
        word_lists = sets["words"].combine_chunks()
        query_indices = np.flatnonzero(sets["seeks"])
        ids = sets.select(["group_id", "set_id"])
        group_codes, set_codes = (
            pc.rank(column, tiebreaker="dense").to_numpy() for column in ids.columns
        )
        is_candidate = (group_codes[query_indices, None] == group_codes) & (
            set_codes[query_indices, None] != set_codes
        )
        shared_counts = count_shared_words(word_lists, query_indices) * is_candidate
        sizes = word_lists.value_lengths().to_numpy()
        similarity = shared_counts / (
            sizes[query_indices, None] + sizes - shared_counts
        )
        best_matches = (
            ids.take(query_indices)
            .append_column("partner_id", sets["set_id"].take(similarity.argmax(axis=1)))
            .append_column("similarity", [similarity.max(axis=1)])
        )
        return best_matches.filter(
            pc.greater_equal(best_matches["similarity"], min_similarity)
        ).to_batches()

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare sets tile by tile, combining small tiles to amortize the per-call overhead."""
        pending_batches = []
        for batch in batches:
            sets = pa.Table.from_batches([*pending_batches, batch])
            start = 0
            for end in np.flatnonzero(np.diff(sets["tile"].to_numpy())) + 1:
                if end - start >= _SETS_PER_MATMUL:
                    yield from compare_sets(sets[start:end])
                    start = end
            pending_batches = sets[start:].to_batches()
        if pending_batches:
            yield from compare_sets(pa.Table.from_batches(pending_batches))

    partitioned_sets = (
        tiled_sets.select(*_SET_COLUMNS, "seeks", "tile")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    schema = "group_id string, set_id string, partner_id string, similarity double"
    return partitioned_sets.mapInArrow(compare_tiles, schema)
