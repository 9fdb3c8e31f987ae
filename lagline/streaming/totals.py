"""Running aggregates over one feed. Each batch is aggregated, then merged into the stored table.

The table is the only state, so state size is bounded by months and pathogens. Each commit records
the batch id, which prevents a replayed batch from being counted twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.staging import RECALL_DATE, clean_recalls, aggregate_outbreak_cohorts
from lagline.schemas import HARM_COLUMNS
from lagline.sinks.tables import OverwriteTable
from lagline.streaming.job import StreamJob

QUIET_DAYS = 30


def stream_outbreak_month_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly outbreak totals per pathogen and state, however late reports arrive."""
    job = StreamJob(
        "outbreak_month_totals", spark, data_dir, warehouse_dir, files_per_batch
    )
    table = OverwriteTable(spark, job.folder("totals"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        totals = job.feeds.pathogens.monthly_totals(
            aggregate_outbreak_cohorts(batch, "state"), "state"
        )
        keys = ("outbreak_date", "pathogen_keyword", "state")
        table.replace(count_outbreaks(table.with_rows(totals), *keys), batch_id)

    input_columns = (
        "year",
        "month",
        "primary_mode",
        "etiology",
        "state",
        *HARM_COLUMNS,
    )
    job.for_each_batch(job.read("raw_outbreaks").select(*input_columns), merge_batch)
    return table.read().withColumnsRenamed(
        {name: f"total_{name}" for name in HARM_COLUMNS}
    )


def build_daily_waves(tagged_recalls: DataFrame) -> DataFrame:
    """Aggregate recalls into one single-day wave per pathogen and recall date."""
    day = col(RECALL_DATE)
    return (
        tagged_recalls.filter(day.isNotNull())
        .groupBy("pathogen_keyword", day.alias("wave_start"), day.alias("wave_end"))
        .agg(
            count("*").alias("recalls"),
            count_if("is_high_severity").alias("high_severity_recalls"),
        )
    )


def merge_waves(waves: DataFrame, max_gap_days: int = QUIET_DAYS) -> DataFrame:
    """Merge each pathogen's waves that overlap or are at most `max_gap_days` apart."""
    window = Window.partitionBy("pathogen_keyword").orderBy("wave_start")
    previous_end = F.max("wave_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        waves.withColumn(
            "starts_anew", datediff("wave_start", previous_end) > max_gap_days
        )
        .withColumn("wave", count_if("starts_anew").over(window))
        .groupBy("pathogen_keyword", "wave")
        .agg(
            F.min("wave_start").alias("wave_start"),
            F.max("wave_end").alias("wave_end"),
            F.sum("recalls").alias("recalls"),
            F.sum("high_severity_recalls").alias("high_severity_recalls"),
        )
        .drop("wave")
    )


def stream_recall_waves(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize recalls into waves per pathogen; a late-arriving recall can merge two waves."""
    job = StreamJob("recall_waves", spark, data_dir, warehouse_dir, files_per_batch)
    table = OverwriteTable(spark, job.folder("waves"))

    def merge_batch(recalls: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        new_waves = build_daily_waves(job.feeds.pathogens.tag_recalls(recalls))
        table.replace(merge_waves(table.with_rows(new_waves)), batch_id)

    staged = clean_recalls(job.read("raw_recalls"))
    projected = staged.select(RECALL_DATE, "reason_for_recall", "is_high_severity")
    job.for_each_batch(projected, merge_batch)
    return table.read()
