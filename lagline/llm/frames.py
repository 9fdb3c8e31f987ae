"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from lagline.llm.arrays import run_start_mask
from lagline.llm.texts import flatten, slice_by_bytes, text_bytes
from lagline.operators.execution import (
    materialize_lookup,
    new_shared_path,
    session_settings,
    ship_package,
)
from lagline.sinks.filesystem import Folder

Store = Callable[..., DataFrame]

SPANS = "array<struct<start: long, end: long>>"

# Bytes of text processed in Python at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_DEFAULT_WRITE_OPTIONS = {"compression": "zstd"}
# Multi-megabyte rows are already compressed. Small row groups limit reader and writer memory use.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_ROWS_PER_CHUNK = 1 << 12
_VECTOR_CHUNK_SIZE = 1 << 12


def create_temp_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a temporary folder on shared storage that is deleted when the application ends."""
    folder = Folder(spark, new_shared_path(spark, purpose))
    folder.create_for_this_run()
    return folder


def write_table(rows: DataFrame, path: str, large_rows: bool = False) -> DataFrame:
    """Write a new Parquet table, clean up upstream shuffle files, and read the table back."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(
            **(_LARGE_ROW_WRITE_OPTIONS if large_rows else _DEFAULT_WRITE_OPTIONS)
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write rows to a table that survives executor loss and is deleted when the application ends."""
    return write_table(
        rows, f"{create_temp_folder(rows.sparkSession, 'step').path}/rows", large_rows
    )


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a variant of `materialize` whose tables are deleted when the context exits."""
    folders: list[Folder] = []

    def materialize_scratch(rows: DataFrame, large_rows: bool = False) -> DataFrame:
        folders.append(create_temp_folder(rows.sparkSession, "scratch"))
        return write_table(rows, f"{folders[-1].path}/rows", large_rows)

    try:
        yield materialize_scratch
    finally:
        for folder in folders:
            folder.discard()


def fold_materialized(
    rows: DataFrame, step: Callable[..., DataFrame], values: Iterable
) -> DataFrame:
    """Apply `step(rows, value)` per value, materializing each result and deleting the previous one."""
    previous_folder = None
    for value in values:
        folder = create_temp_folder(rows.sparkSession, "step")
        rows = write_table(step(rows, value), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return rows


def wrap_row() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def _retained_column_names(
    names: Sequence[str], result_cols: Sequence[str]
) -> list[str]:
    replaced = {name.lower() for name in result_cols}
    return [name for name in names if name.lower() not in replaced]


def unwrap_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct and append `result_cols`, which replace fields of the same name."""
    names = _retained_column_names(rows.schema["row"].dataType.names, result_cols)
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names), *result_cols
    )


def with_text_columns(
    documents: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    text: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of texts in an Arrow UDF.

    Only the bytes of `text` (the `text` column by default) and `inputs` are sent to Python.
    """
    ship_package(documents.sparkSession)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = slice_by_bytes(flatten(batch.field(0))[1], slice_bytes)
            results = (compute(*batch[row_slice].flatten()) for row_slice in slices)
            yield pa.concat_arrays(
                [pa.StructArray.from_arrays(cols, names) for cols in results]
            )

    names = compute_udf.returnType.names
    udf_input = struct(text_bytes() if text is None else text, *inputs)
    # The `inline` generator prevents downstream filters from evaluating the UDF a second time.
    results = inline(array(compute_udf(udf_input)))
    escaped = (
        name.replace("`", "``")
        for name in _retained_column_names(documents.columns, names)
    )
    return documents.select(*(f"`{name}`" for name in escaped), results)


def map_batches(
    rows: DataFrame, function: Callable, schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors, then apply `function` with `mapInArrow`."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices containing about `slice_bytes` bytes of `text`."""
    for batch in batches:
        for row_slice in slice_by_bytes(flatten(batch["text"])[1], slice_bytes):
            yield batch[row_slice]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever the integer `key` column changes, yielding (value, slice)."""
    for batch in batches:
        keys = batch[key].to_numpy()
        bounds = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
        for start, end in zip(bounds, bounds[1:]):
            yield int(keys[start]), batch[start:end]


def join_to_group(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows to a lookup table with one row per key, using a null-safe inner join."""
    if not keys:
        return rows.withColumns(
            {name: lit(v) for name, v in lookup.first().asDict().items()}
        )
    keyed = lookup.withColumn("_key", struct(*keys)).drop(*keys)
    return (
        rows.withColumn("_key", struct(*keys))
        .join(materialize_lookup(keyed), "_key")
        .drop("_key")
    )


def with_position(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    keep: Store = materialize,
) -> DataFrame:
    """Add each row's zero-based `position` within its group.

    Unlike a window function, this spreads a large group over many tasks: rows are range-partitioned,
    and offsets need only one count per partition and group. Ties are also spread across partitions,
    in arbitrary order. `keep` materializes the sorted rows, so retries see the same order.
    """
    sorted_df = keep(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_origin")
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    keys = [*group_by, "_range"]
    counts = sorted_df.groupBy(*keys).agg(
        count("*").alias("n"), F.min("_place").alias("first")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*group_by).orderBy("_range")
    ) - F.col("n")
    offsets = counts.select(*keys, (preceding_count - F.col("first")).alias("_shift"))
    with_offsets = join_to_group(sorted_df, offsets, keys)
    return with_offsets.select(*rows.columns, expr("_place + _shift AS position"))


def with_exclusive_prefix_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **sum_cols: str,
) -> DataFrame:
    """Add sums over each group's preceding rows. `sum_cols` maps output names to input columns.

    Prefix sums are computed within fixed-size chunks, then offset by the totals of earlier chunks.
    """
    indexed = with_position(rows, group_by, order_by)
    indexed = indexed.withColumn("_stretch", expr(f"position div {_ROWS_PER_CHUNK}"))
    keys = [*group_by, "_stretch"]

    def sum_preceding(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    totals = indexed.groupBy(*keys).agg(
        *(F.sum(col).alias(name) for name, col in sum_cols.items())
    )
    offsets = totals.withColumns(
        {name: sum_preceding(name, group_by, "_stretch") for name in sum_cols}
    )
    sums = {
        name: F.col(name) + sum_preceding(col, keys, "position")
        for name, col in sum_cols.items()
    }
    return (
        join_to_group(indexed, offsets, keys)
        .withColumns(sums)
        .drop("position", "_stretch")
    )


def sum_over_partitions(
    rows: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Compute one vector per partition and sum them on the executors, collecting only the total."""
    schema = "start long, values binary"

    def split_vector(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, length, _VECTOR_CHUNK_SIZE):
            chunk = vector[start : start + _VECTOR_CHUNK_SIZE].astype(np.float64)
            if chunk.any():
                yield pa.record_batch({"start": [start], "values": [chunk.tobytes()]})

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(length)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                total[start : start + _VECTOR_CHUNK_SIZE] += np.frombuffer(
                    values.as_buffer()
                )
        return total

    partial_sums = map_batches(
        rows, lambda batches: split_vector(compute_vector(batches)), schema
    )
    totals = map_batches(
        partial_sums.repartition("start"),
        lambda batches: split_vector(sum_chunks(batches)),
        schema,
    )
    return sum_chunks(totals.toArrow().to_batches())
