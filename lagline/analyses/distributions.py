"""Recall lag distributions: quantiles, confidence intervals, survival curves and sampling."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    least,
    lit,
    product,
    row_number,
    xxhash64,
)

from lagline.operators.grouping import null_safe_join
from lagline.plans import lag_measures as lag
from lagline.plans.feeds import Feeds
from lagline.plans.marts import food_category_or_unknown
from lagline.plans.matching import HORIZON_DAYS, PathogenMap, select_first_recalls
from lagline.plans.staging import RECALL_DATE
from lagline.schemas import HARM_COLUMNS

_STRATUM = ("pathogen_category", "outbreak_year")


def lag_quantiles(
    matches: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank lag quantiles per pathogen category and year.

    Uses a histogram of lag days, which is no larger than a quantile sketch and has no rank error.
    """
    stratum_window = Window.partitionBy(*_STRATUM)
    percentile_sql = (
        "min(if(so_far * 100 >= {0} * total, days_to_recall, NULL)) AS p{0}_days"
    )
    return (
        lag.count_outbreaks_by_lag(matches, *_STRATUM)
        .withColumn(
            "so_far", F.sum("outbreaks").over(stratum_window.orderBy("days_to_recall"))
        )
        .withColumn("total", F.sum("outbreaks").over(stratum_window))
        .groupBy(*_STRATUM)
        .agg(
            lag.matched_outbreaks(),
            *(expr(percentile_sql.format(p)) for p in percentiles),
        )
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and tail lags per pathogen category and year."""
    return lag_quantiles(Feeds(spark, data_dir).matched_cohorts(*_STRATUM))


def bootstrap_means(
    matches: DataFrame, n_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute the mean lag per food category with a 95% percentile bootstrap interval.

    Sampling n lags with replacement is equivalent to one multinomial draw over the lag histogram.
    Each task therefore receives one row per lag day, and its cost is independent of n.
    """

    def compute_interval(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("days_to_recall")
        category = histogram["food_category"][0].as_py()
        days = histogram["days_to_recall"].to_numpy()
        counts = histogram["outbreaks"].to_numpy()
        n = counts.sum()
        rng = np.random.default_rng([seed, zlib.crc32(category.encode())])
        means = rng.multinomial(n, counts / n, n_resamples) @ days / n
        ci_low, ci_high = np.quantile(means, [0.025, 0.975], method="inverted_cdf")
        return pa.table(
            {
                "food_category": [category],
                "matched_outbreaks": [n],
                "avg_days_to_recall": [counts @ days / n],
                "ci_low": [ci_low],
                "ci_high": [ci_high],
            }
        )

    schema = (
        "food_category string, matched_outbreaks bigint, avg_days_to_recall double, "
        "ci_low double, ci_high double"
    )
    lag_counts = lag.count_outbreaks_by_lag(
        matches.drop(*HARM_COLUMNS), food_category_or_unknown()
    )
    return lag_counts.groupBy("food_category").applyInArrow(compute_interval, schema)


def lag_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a reproducible 95% bootstrap confidence interval for each food category's mean lag."""
    return bootstrap_means(Feeds(spark, data_dir).matched_cohorts("food_category"))


def stratified_sample(
    matches: DataFrame, cohorts: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` matches per category and year, with sampling weights.

    Rows are ranked by a hash of the id, so the sample is deterministic. Spark applies the rank
    limit in each task before the shuffle, so a full stratum is never shuffled to one task. Stratum
    sizes come from `cohorts`, which must cover the same matches.
    """
    id_hash = xxhash64("outbreak_id", lit(seed))
    sample_window = Window.partitionBy(*_STRATUM).orderBy(id_hash, "outbreak_id")
    sampled = matches.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= sample_size
    )
    stratum_sizes = cohorts.groupBy(*_STRATUM).agg(
        F.sum("outbreaks").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return (
        null_safe_join(sampled, stratum_sizes, _STRATUM)
        .drop("draw")
        .withColumn("weight", weight)
    )


def match_review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of matches per category and year for manual review."""
    review_cols = (*_STRATUM, "pathogen_raw", "recall_number", "reason_for_recall")
    feeds = Feeds(spark, data_dir)
    matches = feeds.matches(*review_cols).select(
        "outbreak_id", *review_cols, "days_to_recall"
    )
    return stratified_sample(
        matches, feeds.matched_cohorts(*review_cols), sample_size, seed
    )


def waiting_times(
    outbreaks: DataFrame, recalls: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Count `recalled` and `censored` outbreaks per pathogen category and `wait_day`.

    Unmatched outbreaks are right-censored at the end of the match window or the recall feed,
    whichever comes first. Outbreaks with no date, or dated after the feed ends, are excluded.
    """
    max_recall_date = recalls.agg(F.max(RECALL_DATE)).scalar()
    label_cols = ["pathogen_keyword", "pathogen_category"]
    candidate_recalls = pathogens.tag_recalls(recalls, label_cols).select(
        RECALL_DATE, *label_cols
    )
    cohorts = lag.count_outbreaks(outbreaks, "outbreak_date", "pathogen_raw")
    observations = (
        pathogens.tag_outbreaks(cohorts, label_cols)
        .join(
            select_first_recalls(candidate_recalls, "pathogen_category"),
            ["outbreak_date", *label_cols],
            "left",
        )
        .groupBy("outbreak_date", "pathogen_raw", "outbreaks", "pathogen_category")
        .agg(F.min(datediff(RECALL_DATE, "outbreak_date")).alias("lag"))
        .withColumn("watched", datediff(max_recall_date, "outbreak_date"))
    )
    censor_day_sql = f"if(watched > {HORIZON_DAYS}, {HORIZON_DAYS}, watched)"
    wait_day = expr(f"bigint(coalesce(lag, {censor_day_sql})) AS wait_day")
    event_counts = observations.groupBy("pathogen_category", wait_day).agg(
        expr("sum(if(lag IS NULL, 0, outbreaks)) AS recalled"),
        expr("sum(if(lag IS NULL, outbreaks, 0)) AS censored"),
    )
    return event_counts.filter("wait_day >= 0")


def kaplan_meier(event_counts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve from the output of `waiting_times`.

    Each window partition holds at most one row per day of the horizon.
    """
    day_window = Window.partitionBy("pathogen_category").orderBy("wait_day")
    at_risk_window = day_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(col("recalled") + col("censored")).over(at_risk_window)
    return event_counts.select(
        "pathogen_category",
        "wait_day",
        at_risk.alias("at_risk"),
        "recalled",
        "censored",
    ).withColumn(
        "still_waiting", product(expr("1 - recalled / at_risk")).over(day_window)
    )


def recall_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of outbreaks with no recall after each day, including unmatched ones."""
    feeds = Feeds(spark, data_dir)
    return kaplan_meier(
        waiting_times(feeds.outbreaks(), feeds.recalls(), feeds.pathogens)
    )
