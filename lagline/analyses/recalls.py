"""Analyses of the recall feed alone: events, firms, processing times and the open backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    median,
    nullif,
    trunc,
    when,
)

from lagline.functions.dates import month_starts
from lagline.functions.parsing import compact_date
from lagline.functions.text import is_non_empty
from lagline.plans.feeds import Feeds
from lagline.plans.staging import RECALL_DATE
from lagline.schemas import RECALL_CLASSES
from lagline.sinks.warehouse import GOLD, Warehouse

MILESTONES = {
    "classified": "center_classification_date",
    "reported": "report_date",
    "terminated": "termination_date",
}
# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_BITS = 14

_TERMINATION = f"{compact_date('termination_date')} AS termination_date"


def roll_up_events(recalls: DataFrame) -> DataFrame:
    """Aggregate to one row per `event_id`, counting by firm and by recall number in one pass."""
    # Class names sort from most to least severe, so the minimum is the most severe.
    known_class = when(
        col("classification").isin(*RECALL_CLASSES), col("classification")
    )
    firm_keys = ("event_id", "recalling_firm")
    number_keys = ("event_id", "recall_number")
    top_firm = "min(if(recalling_firm IS NULL, NULL, struct(-n, recalling_firm))).recalling_firm"
    return (
        recalls.filter(is_non_empty("event_id"))
        .groupingSets(
            [firm_keys, number_keys], "event_id", "recalling_firm", "recall_number"
        )
        .agg(
            grouping("recall_number").alias("is_per_firm"),
            count("*").alias("n"),
            F.min(RECALL_DATE).alias("begun"),
            F.max("report_date").alias("reported"),
            F.min(known_class).alias("worst"),
        )
        .groupBy("event_id")
        .agg(
            expr("sum(n * is_per_firm) AS row_count"),
            count("recall_number").alias("recalls"),
            expr(f"{top_firm} AS recalling_firm"),
            F.min("begun").alias("first_initiation_date"),
            F.max("reported").alias("last_report_date"),
            F.min("worst").alias("worst_classification"),
        )
    )


def recall_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll recalled products up to events, so that one incident with many products counts once."""
    return roll_up_events(Feeds(spark, data_dir).recalls("event_id"))


def summarize_firm_recalls(recalls: DataFrame) -> DataFrame:
    """Return each firm's recall counts and the gaps between its recalls.

    Recalls are pre-aggregated, so a window partition holds at most one row per calendar day.
    """
    prev_date = lag(RECALL_DATE).over(
        Window.partitionBy("recalling_firm").orderBy(RECALL_DATE)
    )
    return (
        recalls.filter(is_non_empty("recalling_firm"))
        .groupBy("recalling_firm", RECALL_DATE)
        .agg(count("*").alias("n"), count_if("is_high_severity").alias("severe"))
        .withColumn("gap", datediff(RECALL_DATE, prev_date))
        .groupBy("recalling_firm")
        .agg(
            F.sum("n").alias("recalls"),
            F.sum("severe").alias("high_severity_recalls"),
            count(RECALL_DATE).alias("recall_days"),
            F.min(RECALL_DATE).alias("first_date"),
            F.max(RECALL_DATE).alias("last_date"),
            count_if(col("gap") <= 365).alias("repeats_within_year"),
            median("gap").alias("median_gap_days"),
        )
    )


def firm_recall_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each firm's recall history and the time between its recalls."""
    return summarize_firm_recalls(Feeds(spark, data_dir).recalls())


def processing_times(recalls: DataFrame) -> DataFrame:
    """Summarize the days from initiation to each milestone, by year and class.

    Statistics are computed from pre-aggregated counts per duration.
    """
    keys = ("recall_year", "classification", "milestone")
    durations = [
        datediff(column, RECALL_DATE).alias(name) for name, column in MILESTONES.items()
    ]
    return (
        recalls.select("recall_year", "classification", *durations)
        .unpivot(["recall_year", "classification"], None, "milestone", "days")
        .filter("recall_year IS NOT NULL")
        .groupBy(*keys, "days")
        .agg(count("*").alias("n"))
        .withColumn("duration", expr("if(days >= 0, days, NULL)"))
        .groupBy(*keys)
        .agg(
            expr("sum(if(days IS NULL, n, 0)) AS missing"),
            expr("sum(if(days < 0, n, 0)) AS out_of_order"),
            expr("sum(if(days >= 0, n, 0)) AS measured"),
            expr("sum(duration * n) / sum(if(days >= 0, n, NULL)) AS avg_days"),
            expr("percentile(duration, 0.5, n) AS median_days"),
            expr("percentile(duration, 0.9, n) AS p90_days"),
        )
    )


def recall_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long recalls take to be classified, published and closed."""
    return processing_times(Feeds(spark, data_dir).recalls(_TERMINATION))


def monthly_backlog(recalls: DataFrame) -> DataFrame:
    """Count recalls opened, closed and still open per month and severity, filling missing months.

    Each recall expands to just two events (open and close), however long it stays open. The
    windows process at most two rows per month.
    """
    events = f"stack(2, {RECALL_DATE}, 1, 0, termination_date, 0, 1) AS (day, opened, closed)"
    global_window = Window.partitionBy()
    monthly_counts = (
        recalls.filter(f"coalesce(termination_date, {RECALL_DATE}) >= {RECALL_DATE}")
        .selectExpr("is_high_severity", events)
        .filter("day IS NOT NULL")
        .groupBy("is_high_severity", trunc("day", "month").alias("month"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    severity_window = Window.partitionBy("is_high_severity").orderBy("month")
    # Each row fills in the missing months before it; the last row also fills in trailing months.
    gap_start = date_add(lag("month").over(severity_window), 1)
    range_start = coalesce(gap_start, F.min("month").over(global_window))
    is_last = lead("month").over(severity_window).isNull()
    range_end = when(is_last, F.max("month").over(global_window)).otherwise(
        col("month")
    )
    cumulative_window = Window.partitionBy("is_high_severity").orderBy("month_start")
    return (
        monthly_counts.withColumns({"first": range_start, "last": range_end})
        .withColumn("month_start", explode(month_starts(col("first"), col("last"))))
        .selectExpr(
            "is_high_severity",
            "month_start",
            "if(month_start = month, opened, 0) AS opened",
            "if(month_start = month, closed, 0) AS closed",
        )
        .withColumn(
            "open_at_end", F.sum(expr("opened - closed")).over(cumulative_window)
        )
    )


def open_recall_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many recalls are open at each month's end, for Class I and for the rest."""
    return monthly_backlog(Feeds(spark, data_dir).recalls(_TERMINATION))


def firm_sketches(tagged_recalls: DataFrame) -> DataFrame:
    """Return the recall count and a HyperLogLog sketch of firms per pathogen and year."""
    keys = ("pathogen_keyword", "recall_year")
    sketch = hll_sketch_agg(nullif("recalling_firm", lit("")), SKETCH_BITS)
    return (
        tagged_recalls.groupBy(*keys, "recalling_firm")
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("recalls"), sketch.alias("firms"))
        .filter("recall_year IS NOT NULL")
    )


def estimate_distinct_firms(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct `firms` per pathogen over a range of years by merging their sketches."""
    return (
        sketches.filter(col("recall_year").between(first_year, last_year))
        .groupBy("pathogen_keyword")
        .agg(hll_sketch_estimate(hll_union_agg("firms")).alias("firms"))
    )


def approx_distinct_firms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct recalling firms per pathogen, by year and to date, from stored sketches."""
    feeds = Feeds(spark, data_dir)
    sketches = firm_sketches(feeds.pathogens.tag_recalls(feeds.recalls()))
    stored_sketches = Warehouse(spark, warehouse_dir).write(
        GOLD, "firm_sketches", sketches
    )
    cumulative_window = Window.partitionBy("pathogen_keyword").orderBy("recall_year")
    return stored_sketches.select(
        "pathogen_keyword",
        "recall_year",
        "recalls",
        hll_sketch_estimate("firms").alias("firms_in_year"),
        hll_sketch_estimate(hll_union_agg("firms").over(cumulative_window)).alias(
            "firms_to_date"
        ),
    )
