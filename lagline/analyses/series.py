"""Monthly outbreak and recall series per pathogen. Panel size scales with months, not rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    posexplode,
    sqrt,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

from lagline.functions.dates import month_starts
from lagline.functions.numbers import to_wide_decimal
from lagline.operators.execution import materialize, run_concurrently
from lagline.plans.feeds import Feeds
from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.matching import PathogenMap
from lagline.plans.staging import RECALL_DATE

_PANEL_KEYS = ["pathogen_keyword", "month_start"]


def pathogen_month_window() -> WindowSpec:
    """Return a window partitioned by pathogen and ordered by month."""
    return Window.partitionBy("pathogen_keyword").orderBy("month_start")


def outbreak_series(cohorts: DataFrame, pathogens: PathogenMap) -> DataFrame:
    """Count outbreaks and illnesses for every mapped pathogen in every month the feed spans."""
    tagged = pathogens.tag_outbreaks(cohorts, keep_untagged=True).selectExpr(
        "pathogen_keyword", "outbreak_date AS month_start", "outbreaks", "illnesses"
    )
    counts = materialize(count_outbreaks(tagged, *_PANEL_KEYS))
    month_spine = counts.agg(
        month_starts(F.min("month_start"), F.max("month_start"))
    ).scalar()
    return (
        pathogens.table.select("pathogen_keyword")
        .distinct()
        .withColumn("span", month_spine)
        .select("pathogen_keyword", explode("span").alias("month_start"))
        .join(counts, _PANEL_KEYS, "left")
        .fillna(0)
    )


def month_panel(
    cohorts: DataFrame, recalls: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Join `outbreak_series` with counts of the recalls initiated in the same months."""
    recall_counts = (
        pathogens.tag_recalls(recalls)
        .groupBy("pathogen_keyword", trunc(RECALL_DATE, "month").alias("month_start"))
        .agg(
            count("*").alias("recalls"),
            count_if("is_high_severity").alias("high_severity_recalls"),
        )
    )
    series, materialized_counts = run_concurrently(
        cohorts.sparkSession,
        lambda: outbreak_series(cohorts, pathogens),
        lambda: materialize(recall_counts),
    )
    return series.join(materialized_counts, _PANEL_KEYS, "left").fillna(0)


def pathogen_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free monthly series of outbreak and recall counts per pathogen."""
    feeds = Feeds(spark, data_dir)
    return month_panel(feeds.cohorts(), feeds.recalls(), feeds.pathogens)


def lead_correlations(panel: DataFrame, max_lead: int = 6) -> DataFrame:
    """Compute the Pearson correlation of outbreaks with recalls 0 to `max_lead` months later.

    The sums use integer arithmetic, so a constant series is detected exactly and yields null.
    """
    lead_recalls = array(
        *(
            F.lead("recalls", lead).over(pathogen_month_window())
            for lead in range(max_lead + 1)
        )
    )
    y = to_wide_decimal(col("later_recalls"))
    x = when(y.isNotNull(), to_wide_decimal(col("outbreaks")))
    n_pairs = count(y)
    xy, xx, yy = (
        (n_pairs * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")
        for a, b in ((x, y), (x, x), (y, y))
    )
    return (
        panel.withColumn("later", lead_recalls)
        .select("*", posexplode("later").alias("lead", "later_recalls"))
        .groupBy("pathogen_keyword", col("lead").cast("bigint").alias("lead_months"))
        .agg(
            n_pairs.alias("month_pairs"),
            try_divide(xy, sqrt(xx * yy)).alias("correlation"),
        )
        .withColumn("correlation", expr("if(abs(correlation) < 1e-9, 0, correlation)"))
    )


def outbreak_recall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether months with many outbreaks are followed by months with many recalls."""
    return lead_correlations(pathogen_month_panel(spark, data_dir))


def seasonal_spikes(
    panel: DataFrame, years: int = 5, min_outbreaks: int = 3
) -> DataFrame:
    """Return the months more than two standard deviations above their seasonal baseline.

    The baseline is the same month and its two adjacent months in each of the preceding `years`.
    The test uses integer arithmetic, so rounding never flags a month exactly at the threshold.
    """
    lags = [12 * year + offset for year in range(1, years + 1) for offset in (-1, 0, 1)]
    n, max_lag = len(lags), max(lags)
    history = collect_list(to_wide_decimal(col("outbreaks"))).over(
        pathogen_month_window().rowsBetween(-max_lag, -1)
    )
    following_recalls = F.sum("recalls").over(pathogen_month_window().rowsBetween(0, 5))
    baseline = [f"get(history, {max_lag - lag})" for lag in lags]
    return (
        panel.withColumns({"history": history, "following_recalls": following_recalls})
        .filter(f"size(history) = {max_lag} AND outbreaks >= {min_outbreaks}")
        .selectExpr(
            "*",
            f"{' + '.join(baseline)} AS total",
            f"{' + '.join(f'{value} * {value}' for value in baseline)} AS squares",
        )
        .withColumn("excess", expr(f"{n} * outbreaks - total"))
        .withColumn("spread", expr(f"{n} * squares - total * total"))
        .filter(f"excess > 0 AND {n - 1} * excess * excess > {4 * n} * spread")
        .selectExpr(
            *_PANEL_KEYS,
            "outbreaks",
            f"double(total) / {n} AS baseline_mean",
            f"sqrt(double(spread) / {n * (n - 1)}) AS baseline_stddev",
            "following_recalls",
        )
    )


def outbreak_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months with unusually many outbreaks of a pathogen, and count the subsequent recalls."""
    return seasonal_spikes(pathogen_month_panel(spark, data_dir))
