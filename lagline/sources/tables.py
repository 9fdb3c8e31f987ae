"""Read input tables stored as `<name>.parquet` (a file or directory) in one data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from lagline.operators.grouping import union_by_name
from lagline.schemas import INPUT_SCHEMAS
from lagline.sinks.dated import MissingSnapshotError
from lagline.sinks.filesystem import Folder
from lagline.sinks.warehouse import RAW, Warehouse

# Commit mark for a warehouse table that is only a copy of a plain Parquet input.
COPY = "copy"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve an input table's path. If `data_dir` is a warehouse, its raw layer is searched too.

    A table loaded or imported by a job takes precedence over plain Parquet in the same directory.
    The fallback is a table that a build copied from another directory, or its recorded source path.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    warehouse = Warehouse(spark, data_dir)
    raw_table = warehouse.table(RAW, name.removeprefix("raw_"))
    if raw_table.exists and not raw_table.has_applied(COPY):
        return raw_table.location
    if Folder(spark, parquet_path).exists():
        return parquet_path
    return (
        raw_table.location
        if raw_table.exists
        else warehouse.noted_source(name) or parquet_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, regardless of partition layout."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    df = spark.read.schema(schema).parquet(table_path(spark, data_dir, name))
    return df if df.columns == schema.names else df.select(*schema.names)


def count_rows_per_run(
    *tables: DataFrame, only: date | None = None
) -> dict[date, list[int]]:
    """Count each table's rows for every weekly run date present in all of the tables.

    `only` restricts the result to one date and raises `MissingSnapshotError` if a table lacks it.
    """
    union_df = union_by_name(
        *(df.selectExpr("run_date", f"{i} AS feed") for i, df in enumerate(tables))
    )
    count_exprs = (expr(f"count_if(feed = {i})") for i in range(len(tables)))
    runs = (
        (filter_by_run_dates(union_df, [only]) if only else union_df)
        .groupBy("run_date")
        .agg(*count_exprs)
        .collect()
    )
    counts_by_date = {run_date: counts for run_date, *counts in runs if all(counts)}
    if only and not counts_by_date:
        raise MissingSnapshotError(f"Not every feed has a snapshot of {only}")
    return counts_by_date


def run_dates(*tables: DataFrame, only: date | None = None) -> list[date]:
    """Return the run dates from `count_rows_per_run` in ascending order."""
    return sorted(count_rows_per_run(*tables, only=only))


def filter_by_run_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to the given run dates; the predicate is pushed down to the scan."""
    return df.filter(col("run_date").isin(*dates))
