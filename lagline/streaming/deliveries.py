"""Streaming jobs over recall deliveries: deduplicated versions, current state, and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, struct, when

from lagline.changes.deliveries import VERSION
from lagline.functions.text import is_non_empty
from lagline.plans.staging import IS_HIGH_SEVERITY, clean_recalls
from lagline.schemas import RECALL_CLASSES, RECALL_COLUMNS
from lagline.sinks.batches import BatchTable
from lagline.sinks.tables import UpsertTable
from lagline.sources.tables import filter_by_run_dates, run_dates
from lagline.streaming.job import StreamJob


def deduplicate_versions(deliveries: DataFrame) -> DataFrame:
    """Return distinct staged food recall versions, with a SHA-256 `digest` of the raw values."""
    digest = f"unhex(sha2(to_json(struct({', '.join(RECALL_COLUMNS)})), 256)) AS digest"
    return clean_recalls(deliveries, ["run_date", digest]).distinct()


def stream_stage_recalls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stage recall deliveries as they arrive, dropping previously delivered versions.

    The stored versions are the only state, and each batch reads only the partitions for its run
    dates. Spark's built-in streaming deduplication would keep every digest in state indefinitely
    and shuffle all rows with the same digest to a single task.
    """
    job = StreamJob("stage_recalls", spark, data_dir, warehouse_dir, files_per_batch)
    table = BatchTable(spark, job.folder("versions"), split_by="run_date")

    def append_new_versions(batch: DataFrame, batch_id: int) -> None:
        versions = deduplicate_versions(batch)
        if batch_id > 0:
            existing = filter_by_run_dates(
                table.read("run_date date, digest binary", batch_id), run_dates(batch)
            )
            versions = versions.join(existing, ["run_date", "digest"], "left_anti")
        table.append(versions, batch_id)

    deliveries = job.read("recall_updates")
    job.for_each_batch(deliveries, append_new_versions)
    staged_schema = clean_recalls(deliveries).schema
    return table.read(f"run_date date, {staged_schema.toDDL()}").select(
        "run_date", *staged_schema.names
    )


def get_current_state(deliveries: DataFrame) -> DataFrame:
    """Return the latest version and delivery count per recall, regardless of arrival order."""
    value_columns = ("status", "classification", "recalling_firm")
    latest = F.max(struct(*VERSION, *value_columns))
    return (
        deliveries.filter(is_non_empty("recall_number"))
        .groupBy("recall_number")
        .agg(
            *(latest[name].alias(name) for name in ("run_date", *value_columns)),
            F.min("run_date").alias("first_run_date"),
            count("*").alias("deliveries"),
        )
    )


def stream_current_recalls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each recall's latest status and classification into a current-state table."""
    job = StreamJob("current_recalls", spark, data_dir, warehouse_dir, files_per_batch)
    table = UpsertTable(spark, job.folder("recalls"), ["recall_number"])
    job.for_each_batch(
        get_current_state(job.read("recall_updates")), table.merge, mode="update"
    )
    return table.read()


def class_one_alerts(deliveries: DataFrame) -> DataFrame:
    """Return the alert date and upgrade flag for each food recall that was ever Class I.

    The deliveries that determine an alert carry their batch timestamp. On a stream, an alert is
    therefore emitted only by a batch that triggers it or contains an earlier qualifying delivery,
    with no need to read the stored alerts.
    """
    batch_time = current_timestamp().alias("seen_at")
    high_severity = when(
        expr(IS_HIGH_SEVERITY), struct(*VERSION, "recalling_firm", "seen_at")
    )
    is_lower_severity = col("classification").isin(*RECALL_CLASSES[1:])
    lower_severity = when(is_lower_severity, struct("run_date", "seen_at"))
    return (
        deliveries.filter(
            is_non_empty("recall_number") & (col("product_type") == "Food")
        )
        .select("*", batch_time)
        .groupBy("recall_number")
        .agg(
            F.min(high_severity).alias("severe"), F.min(lower_severity).alias("lesser")
        )
        .select(
            "*",
            batch_time,
            expr("(lesser.run_date < severe.run_date) <=> true AS was_upgraded"),
        )
        .filter("severe.seen_at = seen_at OR was_upgraded AND lesser.seen_at = seen_at")
        .select(
            "recall_number", "severe.run_date", "severe.recalling_firm", "was_upgraded"
        )
        .withColumnRenamed("run_date", "alert_date")
    )


def stream_class_one_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert one alert per food recall that reaches Class I; late deliveries only update it."""
    job = StreamJob("class_one_alerts", spark, data_dir, warehouse_dir, files_per_batch)
    table = UpsertTable(spark, job.folder("alerts"), ["recall_number"])
    job.for_each_batch(
        class_one_alerts(job.read("recall_updates")), table.merge, mode="update"
    )
    return table.read()
