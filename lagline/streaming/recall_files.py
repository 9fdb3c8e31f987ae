"""Incremental ingestion of recall snapshot files as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnotnull

from lagline.functions.parsing import compact_date
from lagline.operators.execution import cached
from lagline.plans.staging import RECALL_FILTER
from lagline.schemas import RECALL_COLUMNS, string_schema
from lagline.sinks.batches import BatchTable
from lagline.sources.recall_files import extract_recall_records, parse_files
from lagline.streaming.job import StreamJob


def stream_load_recall_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load recall files as they arrive and return a load summary per file.

    Records are written to the `records` table, partitioned by run date. The `files` table logs every
    processed file; its `is_rejected=true` partition holds the rejected files with their content.
    """
    job = StreamJob(
        "load_recall_files", spark, data_dir, warehouse_dir, files_per_batch
    )
    records = BatchTable(spark, job.folder("records"), split_by="run_date")
    files = BatchTable(spark, job.folder("files"), split_by="is_rejected")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_files(batch)) as parsed:
            records.append(extract_recall_records(parsed), batch_id)
            file_log = parsed.drop("records").withColumn(
                "is_rejected", isnotnull("rejected_content")
            )
            files.append(file_log, batch_id)

    job.for_each_batch(job.read("recall_files"), load_batch)
    initiation_date = compact_date("recall_initiation_date")
    file_stats = (
        records.read(f"file_id bigint, {string_schema(RECALL_COLUMNS)}")
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            expr(f"count_if({RECALL_FILTER}) AS food_records"),
            expr(
                f"max(if({RECALL_FILTER}, {initiation_date}, NULL)) AS latest_initiation_date"
            ),
        )
    )
    file_log = files.read("file_id bigint, run_date date, is_rejected boolean")
    return file_log.join(file_stats, "file_id", "left").fillna(
        0, ["records", "food_records"]
    )
