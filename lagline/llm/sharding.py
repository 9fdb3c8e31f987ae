"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a row is assigned to the first node clockwise
from the hash of its key. Once a shard is full, further rows overflow clockwise to the next shard
with spare capacity. No shard exceeds its capacity, even under heavy key skew, and changing the
number of shards moves few rows. All steps are DataFrame operations.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    get,
    lag,
    lit,
    min_by,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lagline.llm.frames import (
    Store,
    scratch_tables,
    materialize,
    unwrap_row,
    wrap_row,
    with_position,
)
from lagline.operators.grouping import union_by_name

VIRTUAL_NODES = 256

# The ring is broadcast, at under 100 bytes per point.
MAX_RING_POINTS = 1 << 20

_RING_BITS = 62


def hash_to_ring(*columns: Column | str) -> Column:
    """Hash the columns to a position on the ring."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _RING_BITS)


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Split a total capacity of `n_rows` plus a `slack` fraction evenly across the shards."""
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _build_ring_ranges(
    spark: SparkSession, shards: Sequence[int], virtual_nodes: int
) -> DataFrame:
    """Build the hash ring as inclusive ranges from `low` to `high`, each owned by a `shard`."""
    replicas = spark.range(virtual_nodes, numPartitions=1)
    nodes = replicas.select("id", explode(lit(list(shards))).alias("shard"))
    points = nodes.select("shard", hash_to_ring("shard", "id").alias("high"))
    wraparound = points.select(min_by("shard", "high"), lit(2**_RING_BITS - 1))
    previous_high = lag("high", default=-1).over(Window.orderBy("high", "shard"))
    return (
        points.union(wraparound)
        .withColumn("low", previous_high + 1)
        .filter("low <= high")
    )


def _assign_ring_owners(
    df: DataFrame, shards: Sequence[int], virtual_nodes: int
) -> DataFrame:
    """Add the `shard`, among `shards`, that owns the next node clockwise from a row's `point`."""
    # Bin the ring, with about one bin per range, to turn the range lookup into an equi-join.
    bin_bits = _RING_BITS - (len(shards) * virtual_nodes).bit_length()
    bins = sequence(shiftright("low", bin_bits), shiftright("high", bin_bits))
    ranges = _build_ring_ranges(df.sparkSession, shards, virtual_nodes).withColumn(
        "sector", explode(bins)
    )
    in_range = expr(
        f"shiftright(point, {bin_bits}) = sector AND point BETWEEN low AND high"
    )
    return df.join(broadcast(ranges), in_range).select(*df.columns, "shard")


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    keep: Store = materialize,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous zero-based index within the shard.

    With zero `slack`, shard row counts differ by at most one. A slack of 0.1 lets a shard hold 10%
    more than the mean, so fewer rows overflow. Each pass routes the pending rows to the next shard
    with spare capacity, which accepts them in the order of a second hash of their key. A pass fills
    about half of the available shards, and only their overflow is processed in the next pass.

    Null is treated as a regular key. Ties on the key are broken by a hash of the row's content, and
    duplicate rows each get a slot, so the result is deterministic regardless of input partitioning.
    Existing `shard` and `slot` columns are overwritten. Empty input produces empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"Need 1 to {MAX_RING_POINTS} ring points and a slack of 0 or more"
        )
    capacity, load = (
        compute_shard_capacities(documents.count(), n_shards, slack),
        [0] * n_shards,
    )
    pending = documents.select(
        wrap_row(),
        hash_to_ring(col(key).cast("string")).alias("point"),
        xxhash64(struct("*").cast("string")).alias("content"),
    )
    assigned = []
    while True:
        available_shards = [
            shard for shard in range(n_shards) if load[shard] < capacity[shard]
        ]
        candidates = _assign_ring_owners(
            pending, available_shards or [0], virtual_nodes
        )
        ranked = with_position(
            candidates, ["shard"], [xxhash64("point"), "content"], keep
        )
        ranked = ranked.withColumn("slot", get(lit(load), "shard") + col("position"))
        within_capacity = col("slot") < get(lit(capacity), "shard")
        assigned.append(ranked.filter(within_capacity))
        pending = ranked.filter(~within_capacity).select(*pending.columns)

        row_counts = dict(ranked.groupBy("shard").count().collect())
        requested_load = [
            current + row_counts.get(shard, 0) for shard, current in enumerate(load)
        ]
        load = list(map(min, requested_load, capacity))
        if load == requested_load:
            return unwrap_row(union_by_name(*assigned), "shard", "slot")


def write_shards(
    documents: DataFrame, path: str, n_shards: int, **ring_options
) -> DataFrame:
    """Write `assign_shards` output to a new directory, partitioned by `shard`, and read it back."""
    with scratch_tables() as store:
        assigned = assign_shards(documents, n_shards, keep=store, **ring_options)
        ordered = assigned.sortWithinPartitions("shard", "slot")
        ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return (
        documents.sparkSession.read.schema(assigned.schema)
        .parquet(path)
        .to(assigned.schema)
    )
