"""Find and group near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Count shingles across the corpus to order them for the adaptive prefix filter. A set whose prefix
   contains only shingles unique to it can't have a match; this prunes most sets.
2. Deduplicate identical sets, so any number of exact copies becomes one representative row.
3. Verify each set against its *hub*, the most typical of its candidates. This connects a large
   group of near duplicates in linear time.
4. Index the sets in cells of bounded size. Each set probes the cells where its prefix has enough
   matches outside its own group, and is filtered and verified there. No pairs are shuffled.

Step 4 skips only pairs that are already connected, so the groups are the connected components of
the full similarity graph.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from lagline.llm.adaptive_prefix import (
    MAX_MATCHES,
    PrefixIndex,
    allowed_misses,
    choose_matches,
    shingle_sets,
)
from lagline.llm.arrays import lengths_to_offsets, segment_sums, to_lists
from lagline.llm.blocks import BLOCK_BYTES, Blocks, KeyCounter, iter_rows, unpack
from lagline.llm.frames import (
    Store,
    split_batches_by_key,
    map_batches,
    scratch_tables,
    materialize,
    unwrap_row,
    wrap_row,
)
from lagline.llm.texts import text_bytes
from lagline.operators.components import label_connected_components
from lagline.operators.grouping import null_safe_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Upper bound on the average number of shingles per cell.
CELL_SHINGLES = 1 << 17

_SET_COLUMNS = ("size", "shared", "prefix", "matches", "typicality", "home")
_SHINGLE_SET_SCHEMA = (
    "doc_id long, identity binary, size long, digest binary, "
    "shared array<long>, prefix long, matches long, typicality double, home long"
)


def _document_fingerprint() -> Column:
    """Return a hash that is equal for rows with the same `doc_id` and `text`."""
    id_bytes = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    return unhex(substring(sha2(concat(id_bytes, lit(b":"), text_bytes()), 256), 1, 32))


def _build_shingle_sets(
    batch: pa.RecordBatch,
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.RecordBatch:
    """Convert a block to `_SHINGLE_SET_SCHEMA`. Rows that can't match get a null `digest`."""
    sizes = np.diff(offsets)
    prefix_lengths = (
        allowed_misses(sizes, threshold)
        + 1
        - segment_sums(frequencies == 1, offsets, int)
    )
    digests = [None] * len(batch)
    shared = [shingles[:0]] * len(batch)
    matches = np.zeros_like(sizes)
    min_hashes = np.zeros_like(sizes)
    typicality = np.zeros(len(batch))
    for row in np.flatnonzero((prefix_lengths > 0) & (sizes > 0)):
        row_shingles, counts = (
            values[offsets[row] : offsets[row + 1]]
            for values in (shingles, frequencies)
        )
        rarest_first = np.argsort(counts, kind="stable")
        digests[row] = xxhash.xxh3_128_digest(row_shingles)
        shared[row] = row_shingles[rarest_first[counts[rarest_first] > 1]]
        matches[row] = choose_matches(counts[rarest_first], threshold)
        # Similar sets tend to have the same minimum hash, which co-locates them in one cell.
        min_hashes[row], typicality[row] = shared[row].min(), np.log(counts).mean()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "identity": batch["identity"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_lists(
                np.concatenate(shared), lengths_to_offsets(list(map(len, shared)))
            ),
            "prefix": prefix_lengths,
            "matches": matches,
            "typicality": typicality,
            "home": min_hashes,
        }
    )


class _SimilaritySelfJoin:
    """A Jaccard self-join over `sets`, the distinct shingle sets that may have a match."""

    def __init__(
        self,
        documents: DataFrame,
        keep: Store,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        block_bytes: int = BLOCK_BYTES,
        cell_shingles: int = CELL_SHINGLES,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Need shingles of a word or more, and a threshold above 0 and up to 1"
            )
        self._keep = keep
        self._cell_shingles = cell_shingles
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        columns = (
            _document_fingerprint().alias("identity"),
            text_bytes().alias("text"),
        )
        texts = documents.select(col("doc_id").cast("long"), *columns)
        with scratch_tables() as keep_temp:
            blocks = Blocks(texts, keep_temp, block_bytes)
            shingled = self._describe(blocks, shingle_words, keep_temp)
            self.rows = keep(shingled.withColumn("id", monotonically_increasing_id()))
        candidates = self.rows.filter("digest IS NOT NULL")
        self._classes = keep(candidates.groupBy("digest").agg(F.min("id").alias("id")))
        self.sets = keep(
            candidates.join(self._classes, "id", "semi").select("id", *_SET_COLUMNS)
        )

    def _describe(self, blocks: Blocks, shingle_words: int, keep: Store) -> DataFrame:
        counter = KeyCounter(blocks.text_bytes // 6, 2, np.uint32)
        threshold = self._threshold

        def count_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(
                shingle_sets(batch["text"], shingle_words)[0], return_counts=True
            )

        def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                (batch,) = unpack(block["content"])
                shingles, offsets = shingle_sets(batch["text"], shingle_words)
                totals = counter.totals(shingles, block["mail"])
                yield _build_shingle_sets(
                    batch, shingles.view(np.int64), offsets, totals, threshold
                )

        blocks_with_counts = blocks.with_mail(
            keep(counter.count(blocks, count_shingles))
        )
        return map_batches(blocks_with_counts, build_sets, _SHINGLE_SET_SCHEMA)

    def members(self) -> DataFrame:
        """Return each row's `identity`, `doc_id`, `size` and representative's `id`, if any."""
        rows = self.rows.select("identity", "doc_id", "size", "digest")
        candidates = null_safe_join(
            rows.filter("digest IS NOT NULL"), self._classes, ["digest"]
        )
        return candidates.unionByName(rows.filter("digest IS NULL"), True).drop(
            "digest"
        )

    def hub_links(self) -> DataFrame:
        """Return an edge from each set `a` to its hub `b` if they meet the similarity threshold."""
        rank = struct("typicality", "id")
        index = _build_index_entries(self.sets, "typicality", "id")
        hubs = index.groupBy("shingle").agg(F.max(rank).alias("hub"))
        candidates = (
            null_safe_join(
                _build_probe_entries(self.sets, "id", "matches"), hubs, ["shingle"]
            )
            .filter("hub.id <> id")
            .groupBy("id", "matches", "hub")
            .count()
            .filter("count >= matches")
            .groupBy(col("id").alias("a"))
            .agg(expr("max(struct(count, hub)).hub.id AS b"))
        )
        for side in "ba":
            sets = self.sets.selectExpr(
                f"id AS {side}", f"struct(size, shared) AS of_{side}"
            )
            candidates = null_safe_join(candidates, sets, [side])
        numerator, denominator = self._threshold.as_integer_ratio()
        overlap = "bigint(size(array_intersect(of_a.shared, of_b.shared)))"
        is_similar = f"{overlap} * {numerator + denominator} >= (of_a.size + of_b.size) * {numerator}"
        return candidates.filter(is_similar).select("a", "b")

    def links_between(self, groups: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`, `overlap`) connecting any two groups that have a similar pair.

        `groups` maps some sets, by `node`, to a `label`; every other set is a singleton group. The
        smaller group probes the larger, so the members of a very large group don't have to probe.
        """
        group_sizes = groups.groupBy("label").agg(count("*").alias("weight"))
        group_members = null_safe_join(
            groups.withColumnRenamed("node", "id"), group_sizes, ["label"]
        )
        n_cells = self._cells_needed().alias("cells")
        cell = xxhash64("home", pmod(xxhash64("id"), "cells"))
        defaults = {
            "label": coalesce("label", "id"),
            "weight": coalesce("weight", lit(1)),
        }
        sets = self._keep(
            null_safe_join(self.sets, self.sets.groupBy("home").agg(n_cells), ["home"])
            .join(group_members, "id", "left")
            .withColumns({"cell": cell, **defaults})
            .drop("home", "cells", "typicality")
        )
        by_cell = (
            self._meetings(sets)
            .repartition("cell")
            .sortWithinPartitions("cell", "visits")
        )
        search = partial(_search_cells, threshold=self._threshold)
        return map_batches(by_cell, search, "a long, b long, overlap long")

    def _meetings(self, sets: DataFrame) -> DataFrame:
        """Salt each cell's probes and replicate its indexed sets for each salt to avoid skew."""
        probes = self._keep(self._visits(sets))
        salt_counts = probes.groupBy("cell").agg(self._cells_needed().alias("parties"))
        salt = pmod(xxhash64("id", "cell"), "parties").alias("party")
        salted_probes = null_safe_join(probes, salt_counts, ["cell"]).select(
            "id", "cell", salt
        )
        build_side = sets.join(salt_counts, "cell").selectExpr(
            *sets.columns, "explode(sequence(0, parties - 1)) AS party", "0 AS visits"
        )
        probe_side = salted_probes.join(sets.drop("cell"), "id").selectExpr(
            "*", "1 AS visits"
        )
        combined = build_side.unionByName(probe_side)
        return combined.withColumn("cell", xxhash64("cell", "party")).drop("party")

    def _cells_needed(self) -> Column:
        return ceil(F.sum("size") / self._cell_shingles)

    def _visits(self, sets: DataFrame) -> DataFrame:
        """Pair each set with every `cell` where higher-ranked groups match enough of its prefix."""
        ranked = sets.withColumn("rank", struct("weight", "label"))
        entries = _build_index_entries(ranked, "cell", "rank")
        index = self._keep(
            entries.groupBy("shingle", "cell").agg(F.max("rank").alias("highest"))
        )
        max_ranks = index.groupBy("shingle").agg(F.max("highest").alias("highest"))
        probes = _build_probe_entries(ranked, "id", "size", "matches", "rank")
        # The first join has one row per shingle and prunes the top-ranked group before the second.
        for table in (max_ranks, index):
            probes = (
                null_safe_join(probes, table, ["shingle"])
                .filter("highest > rank")
                .drop("highest")
            )
        match_counts = probes.groupBy("id", "size", "matches", "cell").count()
        return match_counts.filter("count >= matches").select("id", "size", "cell")

    def components(self) -> DataFrame:
        """Return each distinct `identity` with its `n_shingles` and its component's `first` row."""
        hub_components = label_connected_components(self.hub_links())
        cross_edges = self.links_between(hub_components).select("a", "b")
        labels = label_connected_components(
            cross_edges.union(hub_components)
        ).withColumnRenamed("node", "id")

        sort_key = expr("struct(doc_id IS NULL AS no_id, doc_id, identity)")
        members = self.members().withColumn("first", sort_key)
        labelled = null_safe_join(
            members.filter("id IS NOT NULL"), labels, ["id"], "left"
        )
        labelled = self._keep(labelled.withColumn("label", coalesce("label", "id")))
        canonical = labelled.groupBy("label").agg(F.min("first").alias("first"))
        grouped = null_safe_join(labelled.drop("first"), canonical, ["label"]).drop(
            "label"
        )
        all_members = grouped.unionByName(members.filter("id IS NULL"))
        return all_members.selectExpr(
            "identity", "size AS n_shingles", "first"
        ).distinct()


def _explode_prefix(
    sets: DataFrame, matches: str | int, columns: tuple[str, ...]
) -> DataFrame:
    prefix = f"slice(shared, 1, int(prefix + {matches} - 1))"
    return sets.selectExpr(*columns, f"explode({prefix}) AS shingle")


def _build_index_entries(sets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `shingle` in the longest prefix that any probe can require."""
    return _explode_prefix(sets, MAX_MATCHES, columns)


def _build_probe_entries(sets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `shingle` in each set's adaptive prefix."""
    return _explode_prefix(sets, "matches", columns)


def _search_cells(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Index each cell's build side, which must come first, and stream its probe side against it."""
    for _, cell_batches in groupby(
        split_batches_by_key(batches, "cell"), itemgetter(0)
    ):
        build_batches, index = [], None
        for is_probe, sets in split_batches_by_key(
            (batch for _, batch in cell_batches), "visits"
        ):
            if not is_probe:
                build_batches.append(sets)
                continue
            index = index or PrefixIndex(pa.concat_batches(build_batches), threshold)
            edges = np.fromiter(index.links(sets), (np.int64, 3))
            yield pa.record_batch(list(edges.T), ["a", "b", "overlap"])


def _find_duplicate_components(
    documents: DataFrame, **join_options
) -> tuple[DataFrame, DataFrame]:
    """Return the documents as `row` and `identity`, and the materialized components by identity."""
    with scratch_tables() as keep:
        components = materialize(
            _SimilaritySelfJoin(documents, keep, **join_options).components()
        )
    return (
        documents.select(wrap_row(), _document_fingerprint().alias("identity")),
        components,
    )


def group_near_duplicates(documents: DataFrame, **join_options) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingles are its
    distinct n-grams of `shingle_words` words, compared by 64-bit hash; a shorter document is one
    shingle. Two documents match if the Jaccard similarity of their shingle sets is at least
    `threshold`. These options default to five words and 0.8.

    A null text, or one without words, has an empty set and matches nothing. Rows match on text
    only, even if their ids are equal or null; a component with only null ids gets a null id.
    Existing columns with the output names are replaced, and empty input gives empty output.
    """
    rows, components = _find_duplicate_components(documents, **join_options)
    joined = rows.join(components, "identity").withColumn(
        "component_id", col("first.doc_id")
    )
    return unwrap_row(joined, "n_shingles", "component_id")


def drop_near_duplicates(documents: DataFrame, **join_options) -> DataFrame:
    """Keep one unchanged row with the minimum `doc_id` from each `group_near_duplicates` group.

    Documents without words are all kept, except that rows with equal id and text are deduplicated.
    """
    rows, components = _find_duplicate_components(documents, **join_options)
    canonical = components.filter("identity = first.identity")
    return rows.dropDuplicates(["identity"]).join(canonical, "identity").select("row.*")


def find_similar_pairs(
    documents: DataFrame, **join_options
) -> tuple[DataFrame, DataFrame]:
    """Return all matches of `group_near_duplicates`, without expanding exact duplicates into pairs.

    The first DataFrame maps each `doc_id` to a `class_id`, the minimum id with the same shingles.
    The second lists every pair of similar classes, `class_id` before `other_id`, with its
    `similarity`. It grows quadratically with group size, so prefer the groups where they suffice.
    """
    with scratch_tables() as keep:
        self_join = _SimilaritySelfJoin(documents, keep, **join_options)
        members = keep(self_join.members())
        classes = (
            members.filter("id IS NOT NULL").groupBy("id", "size").agg(F.min("doc_id"))
        )
        edges = self_join.links_between(
            self_join.sets.selectExpr("id AS node", "id AS label")
        )
        for side in "ab":
            edges = null_safe_join(
                edges, classes.toDF(side, f"size_{side}", f"id_{side}"), [side]
            )
        pairs = edges.selectExpr(
            "least(id_a, id_b) AS class_id",
            "greatest(id_a, id_b) AS other_id",
            "overlap / (size_a + size_b - overlap) AS similarity",
        )
        joined = null_safe_join(
            members, classes.toDF("id", "size", "least"), ["id", "size"], "left"
        )
        membership = joined.selectExpr("doc_id", "coalesce(least, doc_id) AS class_id")
        return materialize(membership), materialize(pairs)
