"""Completeness and timeliness checks for the feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lag, lit

from lagline.operators.grouping import union_by_name
from lagline.sources.outbreak_exports import count_records, parse_exports
from lagline.sources.recall_files import parse_files
from lagline.sources.tables import read_table


def compare_volumes(file_counts: DataFrame, max_drop_ratio: float) -> DataFrame:
    """Sum `records` by `feed` and run date, and compare each total with the previous run's."""
    feed_window = Window.partitionBy("feed").orderBy("run_date")
    min_records = col("previous_records") * (1 - max_drop_ratio)
    return (
        file_counts.groupBy("feed", "run_date")
        .agg(
            count("*").alias("files"),
            count_if(col("records") == 0).alias("files_without_records"),
            F.sum("records").alias("records"),
        )
        .withColumn("previous_records", lag("records").over(feed_window))
        .withColumn("has_shrunk", coalesce(col("records") < min_records, lit(False)))
    )


def snapshot_volumes(
    spark: SparkSession, data_dir: str, max_drop_ratio: float = 0.01
) -> DataFrame:
    """Flag week-over-week drops in snapshot record counts, since each load is a full overwrite."""
    recalls = parse_files(
        read_table(spark, data_dir, "recall_files"), ["recall_number"]
    )
    outbreaks = count_records(
        parse_exports(read_table(spark, data_dir, "outbreak_files"))
    )
    record_count_expr = "coalesce(array_size(records), 0)"
    file_counts = union_by_name(
        recalls.selectExpr(
            "'recalls' AS feed", "run_date", f"{record_count_expr} AS records"
        ),
        outbreaks.selectExpr(
            "'outbreaks' AS feed", "run_date", "food_records AS records"
        ),
    )
    return compare_volumes(file_counts, max_drop_ratio)


def compute_lateness_per_run(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by run date and whole weeks late, with each run's cumulative share."""
    arrival_day = "floor(unix_seconds(ingested_at) / 86400)"
    weeks_late = expr(
        f"greatest({arrival_day} - unix_date(run_date), 0) DIV 7 AS weeks_late"
    )
    run_window = Window.partitionBy("run_date")
    delivery_sum = F.sum("deliveries")
    return (
        deliveries.groupBy("run_date", weeks_late)
        .agg(count("*").alias("deliveries"))
        .withColumn(
            "share_arrived",
            delivery_sum.over(run_window.orderBy("weeks_late"))
            / delivery_sum.over(run_window),
        )
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many weeks late each run's deliveries are, to show when its metrics stabilize."""
    return compute_lateness_per_run(read_table(spark, data_dir, "recall_updates"))
