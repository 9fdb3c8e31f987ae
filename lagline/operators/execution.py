"""Helpers to truncate lineage, share intermediate results and run steps concurrently."""

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, explode, expr, spark_partition_id
from pyspark.sql.types import StructType

from lagline.sinks.filesystem import Folder

# Broadcast a table only if its measured uncompressed size is within this limit.
BROADCAST_BYTES = 64 << 20

# Target size of uncompressed text per task, for cases where Spark can't split the input itself.
PORTION_BYTES = 32 << 20

_applications_with_package: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lagline-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/lagline-{purpose}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make lagline importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package that runs from an archive was already distributed with the application.
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, new_shared_path(spark, "code"))
    folder.create_for_this_run()
    folder.write("lagline-modules.zip", buffer.getvalue())
    sc.addPyFile(f"{folder.path}/lagline-modules.zip")
    _applications_with_package.add(sc.applicationId)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    The result survives executor loss and lasts until the application ends. Unlike a checkpoint, it
    is columnar, so readers benefit from column pruning. `options` are passed to the writer.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_shared_path(spark, "step"))
    folder.create_for_this_run()
    rows.write.options(**options).mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_lookup(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table, hinting a broadcast join if it is small and sort-merge otherwise.

    The uncompressed size is measured during the write, because Spark's estimate uses the file
    size, which can be 100x smaller. Never broadcasts if the session has disabled auto-broadcast.
    """
    observation = Observation()
    row_bytes = f"octet_length(string(struct(*))) + {8 * len(rows.columns)}"
    lookup_df = materialize(
        rows.observe(observation, expr(f"sum({row_bytes}) AS bytes"))
    )
    broadcast_enabled = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    is_small = (observation.get["bytes"] or 0) <= broadcast_bytes
    return lookup_df.hint("broadcast" if broadcast_enabled and is_small else "merge")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedCounts:
    """Conditional row counts collected while `rows` is written, avoiding an extra pass."""

    def __init__(self, rows: DataFrame, conditions: Mapping[Hashable, str]):
        self._keys = list(conditions)
        self._observation = Observation()
        count_exprs = [
            expr(f"count_if({condition})") for condition in conditions.values()
        ]
        self.rows = (
            rows.observe(self._observation, *count_exprs) if count_exprs else rows
        )

    def counts(self) -> dict[Hashable, int]:
        """Return the row count for each condition. Call only after `rows` has been written."""
        return (
            dict(zip(self._keys, self._observation.get.values())) if self._keys else {}
        )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that is small on disk but expensive per row across all cores.

    A scan that already uses most cores is returned unchanged, so large inputs aren't shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > cores / 2
        else rows.repartition(cores, *keys)
    )


def repartition_by_size(rows: DataFrame, row_bytes: Column, *keys: str) -> DataFrame:
    """Repartition to one partition per core, or more if they would exceed `PORTION_BYTES`.

    The data size is measured first. Input splits are a poor estimate of the workload, because text
    compresses well and all rows that pass a filter may be in a single split.
    """
    (total_bytes,) = rows.agg(F.sum(row_bytes)).first()
    return _repartition_for_bytes(rows, total_bytes or 0, *keys)


def repartition_if_skewed(rows: DataFrame, row_bytes: Column, *keys: str) -> DataFrame:
    """Repartition by size if the input partitions are skewed; otherwise fall back to `spread`.

    Each partition is measured. The input is skewed if the largest exceeds `PORTION_BYTES` and would
    leave half the cores idle. The keys are then salted with the source partition ID, so that
    duplicates don't all end up in one task.
    """
    partition_id = spark_partition_id()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partition_sizes = rows.groupBy(partition_id).agg(F.sum(row_bytes).alias("bytes"))
    total_bytes, max_bytes = partition_sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    if (
        total_bytes
        and max_bytes > PORTION_BYTES
        and total_bytes / max_bytes <= cores / 2
    ):
        return _repartition_for_bytes(rows, total_bytes, *keys, partition_id)
    return spread(rows, *keys)


def _repartition_for_bytes(
    rows: DataFrame, total_bytes: int, *keys: str | Column
) -> DataFrame:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(total_bytes / PORTION_BYTES)), *keys)


def estimate_rows_per_partition(rows: DataFrame, row_bytes: Column, *keys: str) -> int:
    """Estimate how many rows fit in `PORTION_BYTES`, using the largest per-group mean row size."""
    mean_sizes = rows.groupBy(*keys).agg(avg(row_bytes).alias("mean"))
    (max_mean_bytes,) = mean_sizes.agg(F.max("mean")).first()
    return math.ceil(PORTION_BYTES / (max_mean_bytes or 1))


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, evaluating it again. Spark
    can't push the filter below a generator, so the value is wrapped in a single-element explode.
    """
    return rows.withColumn(name, explode(array(value)))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
