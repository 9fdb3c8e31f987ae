"""Core recall lag reports.

Matches are aggregated into cohorts and weighted by `outbreaks`, so all means are per outbreak.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from lagline.operators.grouping import union_by_name
from lagline.plans import lag_measures as lag
from lagline.plans.feeds import Feeds
from lagline.plans.marts import food_category_or_unknown
from lagline.plans.matching import DAYS_TO_RECALL, PathogenMap, select_first_recalls
from lagline.plans.staging import IS_HIGH_SEVERITY

# The year food safety law changed, and the year lags appeared to start increasing again.
LAW_YEAR = 2011
RECENT_YEAR = 2018


def mean_lag(matches: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Return the match count and unrounded mean lag for each group."""
    return matches.groupBy(*group_cols).agg(lag.matched_outbreaks(), lag.mean_days())


def compare_categories(matches: DataFrame) -> DataFrame:
    """Compute each pathogen category's mean lag and its ratio to the lowest mean.

    The unpartitioned window is safe because the pathogen map bounds the number of rows.
    """
    min_mean_lag = F.min("avg_days_to_recall").over(Window.partitionBy())
    ratio = try_divide("avg_days_to_recall", min_mean_lag)
    return mean_lag(matches, "pathogen_category").withColumn("ratio_to_fastest", ratio)


def lag_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean recall lag across pathogen categories."""
    return compare_categories(
        Feeds(spark, data_dir).matched_cohorts("pathogen_category")
    )


def class_one_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean lag per pathogen category where the first recall is a Class I recall."""
    matches = Feeds(spark, data_dir).matched_cohorts(
        "classification", "pathogen_category"
    )
    return mean_lag(matches.filter(IS_HIGH_SEVERITY), "pathogen_category")


def compare_periods(matches: DataFrame, cutoff_year: int) -> DataFrame:
    """Compute the lag mean and standard deviation before `cutoff_year` and from that year on."""
    period = when(col("outbreak_year") < cutoff_year, "before").otherwise("after")
    return matches.groupBy(period.alias("period")).agg(
        lag.matched_outbreaks(), lag.mean_days(), lag.stddev_days()
    )


def lag_by_period(
    spark: SparkSession, data_dir: str, cutoff_year: int = LAW_YEAR
) -> DataFrame:
    """Compare recall lag before and after the change in law."""
    return compare_periods(Feeds(spark, data_dir).matched_cohorts(), cutoff_year)


def _count_and_mean(
    condition: Column, count_alias: str, mean_alias: str
) -> list[Column]:
    """Build outbreak count and mean lag aggregates over the matches that satisfy `condition`."""
    outbreaks = when(condition, col("outbreaks"))
    count = coalesce(F.sum(outbreaks), lit(0))
    mean = try_divide(F.sum(outbreaks * col("days_to_recall")), count)
    return [count.alias(count_alias), mean.alias(mean_alias)]


def decompose_lag_change(matches: DataFrame, cutoff_year: int) -> DataFrame:
    """Decompose the change in mean lag at `cutoff_year` by pathogen (Kitagawa, 1955).

    `days_from_speed` is the rate effect, from the change in the pathogen's own lag.
    `days_from_mix` is the composition effect, from the change in its share of matches. Summed over
    all pathogens, the two effects equal the total change.
    """
    is_before = col("outbreak_year") < cutoff_year
    period_stats = matches.groupBy("pathogen_keyword").agg(
        *_count_and_mean(is_before, "outbreaks_before", "avg_days_before"),
        *_count_and_mean(~is_before, "outbreaks_after", "avg_days_after"),
    )
    # If a pathogen is missing from one period, impute its lag from the other period.
    return period_stats.selectExpr(
        "*",
        "try_divide(outbreaks_before, sum(outbreaks_before) OVER ()) AS share_before",
        "try_divide(outbreaks_after, sum(outbreaks_after) OVER ()) AS share_after",
        "coalesce(avg_days_before, avg_days_after) AS days_before",
        "coalesce(avg_days_after, avg_days_before) AS days_after",
    ).selectExpr(
        *period_stats.columns,
        "(share_before + share_after) / 2 * (days_after - days_before) AS days_from_speed",
        "(share_after - share_before) * (days_before + days_after) / 2 AS days_from_mix",
    )


def lag_change_by_pathogen(
    spark: SparkSession, data_dir: str, cutoff_year: int = LAW_YEAR
) -> DataFrame:
    """Split the lag change after the change in law into recall speed and pathogen mix effects."""
    return decompose_lag_change(
        Feeds(spark, data_dir).matched_cohorts("pathogen_keyword"), cutoff_year
    )


def compare_recent(
    matches: DataFrame, since_year: int, baseline_start_year: int = LAW_YEAR
) -> DataFrame:
    """Return one row comparing the mean lag from `since_year` on with a baseline period.

    The baseline runs from `baseline_start_year` up to, but excluding, `since_year`.
    """
    year = col("outbreak_year")
    is_baseline = year.between(baseline_start_year, since_year - 1)
    return matches.agg(
        lit(since_year).cast("bigint").alias("since_year"),
        *_count_and_mean(year >= since_year, "matched_outbreaks", "avg_days_to_recall"),
        *_count_and_mean(is_baseline, "earlier_outbreaks", "earlier_avg_days"),
    ).withColumn("lag_ratio", try_divide("avg_days_to_recall", "earlier_avg_days"))


def lag_since_year(
    spark: SparkSession, data_dir: str, since_year: int = RECENT_YEAR
) -> DataFrame:
    """Report whether recall lag has increased again in recent years."""
    return compare_recent(Feeds(spark, data_dir).matched_cohorts(), since_year)


def slowest_foods(matches: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` food categories, ranked by descending mean lag."""
    sort_cols = [desc("avg_days_to_recall"), asc("food_category")]
    top_categories = (
        mean_lag(matches, food_category_or_unknown()).orderBy(*sort_cols).limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return top_categories.select(rank.alias("place"), "*")


def slowest_food_categories(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Rank the food categories with the longest mean recall lag."""
    return slowest_foods(Feeds(spark, data_dir).matched_cohorts("food_category"), top_n)


def lag_per_pathogen(
    outbreaks: DataFrame, recalls: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Compute match rate and lag for every pathogen in the map, matching each independently."""
    join_keys = ["pathogen_keyword", "outbreak_date"]
    lags = (
        pathogens.monthly_totals(outbreaks)
        .join(select_first_recalls(pathogens.offers(recalls)), join_keys, "left")
        .selectExpr("pathogen_keyword", "outbreaks", DAYS_TO_RECALL)
    )
    zero_counts = pathogens.table.selectExpr("pathogen_keyword", "0L AS outbreaks")
    return (
        union_by_name(lags, zero_counts)
        .groupBy("pathogen_keyword")
        .agg(*lag.match_rate_and_lag_metrics())
    )


def lag_by_each_pathogen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match rate and lag per pathogen, counting an outbreak under each of its pathogens."""
    feeds = Feeds(spark, data_dir)
    return lag_per_pathogen(feeds.cohorts(), feeds.recalls(), feeds.pathogens)


def lag_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match rate and lag per state, including unmatched outbreaks."""
    cohorts = Feeds(spark, data_dir).matched_cohorts("state", keep_unmatched=True)
    return cohorts.groupBy("state").agg(*lag.match_rate_and_lag_metrics())


def trailing_lag(matches: DataFrame, window_months: int) -> DataFrame:
    """Compute rolling lag statistics for each category and month that has a match.

    Windows span the trailing `window_months` calendar months. Each month's lag histogram is
    replicated to every window that contains it, which keeps medians exact.
    """
    return (
        lag.count_outbreaks_by_lag(matches, "pathogen_category", "outbreak_date")
        .withColumn("age", explode(sequence(lit(0), lit(window_months - 1))))
        .groupBy(
            "pathogen_category", add_months("outbreak_date", "age").alias("month_start")
        )
        .agg(
            expr("sum(if(age = 0, outbreaks, 0)) AS month_outbreaks"),
            lag.matched_outbreaks().alias("window_outbreaks"),
            lag.mean_days().alias("window_avg_days"),
            lag.median_days().alias("window_median_days"),
        )
        .filter("month_outbreaks > 0")
    )


def lag_rolling_trend(
    spark: SparkSession, data_dir: str, window_months: int = 12
) -> DataFrame:
    """Report monthly recall lag per pathogen category over a rolling window (default one year)."""
    return trailing_lag(
        Feeds(spark, data_dir).matched_cohorts("pathogen_category"), window_months
    )
