"""Upserts and version history for deliveries of new and revised recalls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct

from lagline.operators.execution import materialize, run_concurrently
from lagline.operators.grouping import get_latest_rows, union_by_name
from lagline.schemas import RECALL_COLUMNS
from lagline.sinks.tables import UpsertTable
from lagline.sinks.warehouse import RAW, SILVER, Warehouse
from lagline.sources.tables import read_table

# Versions of a recall are ordered by these columns, regardless of arrival order.
VERSION = ("run_date", "delivery_id")

_HAS_NUMBER = "recall_number IS NOT NULL AND recall_number <> ''"


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per recall number, dropping rows without a number."""
    return get_latest_rows(deliveries.filter(_HAS_NUMBER), ["recall_number"], VERSION)


def apply_deliveries(recalls: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `recalls`, replacing all rows with the same recall number."""
    unchanged = recalls.join(
        updates.select("recall_number"), "recall_number", "left_anti"
    )
    return union_by_name(unchanged, updates).selectExpr(*recalls.columns)


def filter_newer_deliveries(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that are newer than the target's version, with their `change` type.

    The target stores the version of each delivered row, so the result is the same for late or
    duplicate deliveries and for any split into batches.
    """
    # Spark pushes the semi-join below the aggregate if the updates are small enough to broadcast.
    current_versions = (
        target.groupBy("recall_number")
        .agg(
            struct(*(F.max(name).alias(name) for name in VERSION)).alias("held"),
            expr("bool_or(change <> 'inserted') AS was_loaded"),
        )
        .join(updates.select("recall_number"), "recall_number", "left_semi")
    )
    return (
        updates.join(current_versions, "recall_number", "left")
        .filter(col("held").isNull() | (struct(*VERSION) > col("held")))
        .selectExpr(*updates.columns, "if(was_loaded, 'updated', 'inserted') AS change")
    )


def merge_deliveries(
    warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Upsert deliveries into `merged_recalls`, initialized from `raw`, and return the table.

    Only the changed rows are written. Deliveries without a number go to `raw.rejected_deliveries`.
    """
    target = UpsertTable(
        warehouse.spark, warehouse.folder(RAW, "merged_recalls"), ["recall_number"]
    )

    def create_if_missing() -> None:
        if not target.exists:
            null_version = ("date(NULL) AS run_date", "bigint(NULL) AS delivery_id")
            target.merge(
                raw.selectExpr(*RECALL_COLUMNS, *null_version, "'kept' AS change")
            )

    updates, _, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            get_latest_deliveries(deliveries.selectExpr(*RECALL_COLUMNS, *VERSION))
        ),
        create_if_missing,
        lambda: _write_rejected(warehouse, deliveries.filter(f"NOT ({_HAS_NUMBER})")),
    )
    target.merge(filter_newer_deliveries(target.read(), updates))
    return target.read()


def _write_rejected(warehouse: Warehouse, rejected: DataFrame) -> None:
    table_name = "rejected_deliveries"
    rejected_table = warehouse.table(RAW, table_name)
    if rejected_table.exists:
        rejected = union_by_name(rejected_table.read(), rejected).distinct()
    warehouse.write(RAW, table_name, rejected)


def upsert_recalls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly deliveries into the raw recalls instead of running a full reload."""
    raw, deliveries = (
        read_table(spark, data_dir, n) for n in ("raw_recalls", "recall_updates")
    )
    return merge_deliveries(Warehouse(spark, warehouse_dir), raw, deliveries).drop(
        "delivery_id"
    )


def validity_periods(deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each recall number's status and class.

    Deliveries are first deduplicated by recall number and run date, so a window partition holds
    at most one row per week.
    """
    tracked = deliveries.filter(_HAS_NUMBER).select(
        "recall_number", *VERSION, struct("status", "classification").alias("state")
    )
    recall_window = Window.partitionBy("recall_number").orderBy("run_date")
    valid_to = lead("run_date").over(recall_window)
    return (
        get_latest_rows(tracked, ["recall_number", "run_date"], ["delivery_id"])
        .withColumn("state_before", lag("state").over(recall_window))
        .filter("NOT state <=> state_before")
        .select(
            "recall_number",
            row_number().over(recall_window).cast("bigint").alias("version"),
            "state.*",
            col("run_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def recall_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the history of each recall's status and class, which a weekly reload would lose."""
    history = validity_periods(read_table(spark, data_dir, "recall_updates"))
    return Warehouse(spark, warehouse_dir).write(
        SILVER, "recall_version_history", history
    )
