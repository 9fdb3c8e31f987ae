"""Find connected components of nodes linked by shared keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from lagline.operators.execution import materialize
from lagline.operators.grouping import null_safe_join

# Contract the graph to at most this many edges (a few megabytes) so that it fits in a single task.
SINGLE_TASK_MAX_EDGES = 200_000


def label_connected_components(
    edges: DataFrame, single_task_max_edges: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Map each `node` in the (`a`, `b`) edge list to a `label`, its component's representative.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020), which removes a constant
    fraction of the nodes per iteration regardless of path length. Self-loops are ignored.
    """
    edges = _simplify_edges(edges)
    contractions = []
    while edges.count() > single_task_max_edges:
        contractions.append(_merge_neighbours(edges, seed=len(contractions)))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, contractions[-1])
        edges = _simplify_edges(edges)

    labels = materialize(_label_small_graph(edges))
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, "label", labels))
    return labels


class ConnectedComponents:
    """Groups nodes that are transitively linked by shared keys, given (`node`, `key`) rows.

    Each key links its nodes to a single `hub` node, so the edge count is linear in the number of
    nodes per key. Null keys are ignored.
    """

    def __init__(
        self, memberships: DataFrame, single_task_max_edges: int = SINGLE_TASK_MAX_EDGES
    ):
        keyed_df = memberships.filter("key IS NOT NULL")
        self.hubs = materialize(
            keyed_df.groupBy("key").agg(
                F.min("node").alias("hub"), expr("min(node) <> max(node) AS is_shared")
            )
        )
        edges = keyed_df.join(self.hubs.filter("is_shared"), "key")
        self._labels = label_connected_components(
            edges.selectExpr("node AS a", "hub AS b"), single_task_max_edges
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add a `component` column that identifies the connected component of each `node`."""
        return _relabel_nodes(
            df.withColumn("component", F.col("node")), "component", self._labels
        )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `label`: the node with the lowest hash among it and its neighbours."""
    endpoints = (
        struct(xxhash64(lit(seed), col), F.col(col).alias("label")) for col in "ab"
    )
    return materialize(
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["label"].alias("label"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    labelled_df = null_safe_join(df, labels.toDF(column, "_label"), [column], "left")
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Compute the component `label` of each `node` in one task, by hooking and pointer jumping."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays([batch[col] for col in "ab" for batch in batches])
        nodes = endpoints.dictionary_encode()
        a, b = nodes.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "label": nodes.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, edges.toDF("node", "label").schema
    )
