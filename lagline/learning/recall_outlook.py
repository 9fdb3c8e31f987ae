"""Predict whether a recall will follow a new outbreak, and after how many days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    format_string,
    get,
    isnotnull,
    product,
)

from lagline.functions.text import first_entry, normalize_text
from lagline.learning import FIRST_SCORED_YEAR
from lagline.learning.logistic import (
    LogisticModel,
    TermList,
    fit_logistic,
    with_probability,
)
from lagline.operators.execution import materialize
from lagline.operators.grouping import null_safe_join
from lagline.plans import lag_measures as lag
from lagline.plans.feeds import Feeds
from lagline.schemas import HARM_COLUMNS

# The recall feed starts in this year; earlier outbreaks are unmatched because data is missing.
FIRST_RECALL_YEAR = 2004


def _with_terms(outbreaks: DataFrame) -> DataFrame:
    month_term = format_string("month %s", "outbreak_month")
    return outbreaks.withColumn("terms", concat("pathogens", array(month_term)))


def _outcomes(match_results: DataFrame) -> DataFrame:
    dated = match_results.filter("outbreak_date IS NOT NULL")
    return dated.withColumn("was_matched", isnotnull("days_to_recall"))


def fit_recall_probability(cohorts: DataFrame) -> LogisticModel:
    """Fit a model that predicts `was_matched` from an outbreak's mapped `pathogens` and month.

    Cohorts with the same features and label form one weighted example, keeping training data small.
    """
    grouped = cohorts.groupBy(
        "pathogens", "outbreak_month", col("was_matched").alias("label")
    )
    examples = _with_terms(materialize(grouped.agg(F.sum("outbreaks").alias("weight"))))
    return fit_logistic(examples, [TermList("terms")], penalty=0.5)


def predict_recall_follows(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict each recent outbreak's probability of a matching recall, with the actual outcome."""
    feeds = Feeds(spark, data_dir)
    year = col("outbreak_year")
    outbreaks = _outcomes(
        feeds.matches("outbreak_year", "outbreak_month", keep_unmatched=True)
    )
    cohorts = _outcomes(feeds.matched_cohorts(keep_unmatched=True))
    training = cohorts.filter(year.between(FIRST_RECALL_YEAR, first_scored_year - 1))
    holdout = _with_terms(outbreaks.filter(year >= first_scored_year))
    return with_probability(holdout, fit_recall_probability(training)).select(
        "outbreak_id", "outbreak_year", "was_matched", "probability"
    )


def daily_hazards(history: DataFrame) -> DataFrame:
    """Compute the daily hazard per pathogen: the fraction of at-risk outbreaks recalled that day.

    `history` is the output of `count_outbreaks_by_lag` by `pathogens`. Only single-pathogen
    outbreaks are used, because only their lag can be attributed to one pathogen.
    """
    single_pathogen = history.filter("size(pathogens) = 1").withColumn(
        "pathogen", get("pathogens", 0)
    )
    at_risk_window = Window.partitionBy("pathogen").orderBy(desc("days_to_recall"))
    hazard = col("outbreaks") / F.sum("outbreaks").over(at_risk_window)
    return lag.count_outbreaks_by_lag(single_pathogen, "pathogen").select(
        "pathogen", col("days_to_recall").alias("day"), hazard.alias("hazard")
    )


def median_waits(outbreaks: DataFrame, hazards: DataFrame) -> DataFrame:
    """Estimate the median time to recall, as `predicted_days`, for each list of `pathogens`.

    Pathogens are treated as competing risks: the event is the first recall for any of them.
    """
    cumulative_window = Window.partitionBy("pathogens").orderBy("day")
    return (
        outbreaks.select("pathogens")
        .distinct()
        .withColumn("pathogen", explode("pathogens"))
        .join(hazards, "pathogen")
        .withColumn(
            "still_waiting",
            F.round(product(1 - col("hazard")).over(cumulative_window), 9),
        )
        .filter("still_waiting <= 0.5")
        .groupBy("pathogens")
        .agg(F.min("day").cast("double").alias("predicted_days"))
    )


def predict_lags(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return `predicted_days` for the `holdout` matches, with `baseline_days` for comparison.

    The baseline is the median lag of the first-listed pathogen. It is also the fallback prediction
    when none of an outbreak's pathogens has any single-pathogen history.
    """
    primary_pathogen = normalize_text(first_entry("pathogen_raw")).alias(
        "primary_pathogen"
    )
    history = materialize(
        lag.count_outbreaks_by_lag(
            training.drop(*HARM_COLUMNS), primary_pathogen, "pathogens"
        )
    )
    outbreaks = materialize(
        holdout.select("outbreak_id", "days_to_recall", primary_pathogen, "pathogens")
    )
    global_median = history.agg(lag.median_days()).scalar()
    medians = history.groupBy("primary_pathogen").agg(lag.median_days())
    predictions = median_waits(outbreaks, daily_hazards(history))
    return (
        null_safe_join(
            null_safe_join(outbreaks, medians, ["primary_pathogen"], "left"),
            predictions,
            ["pathogens"],
            "left",
        )
        .withColumn("baseline_days", coalesce("median_days_to_recall", global_median))
        .filter("baseline_days IS NOT NULL")
        .selectExpr(
            "outbreak_id",
            "days_to_recall",
            "baseline_days",
            "coalesce(predicted_days, baseline_days) AS predicted_days",
        )
    )


def predict_recall_lag(
    spark: SparkSession, data_dir: str, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the days to recall for each recent matched outbreak, alongside the actual lag."""
    feeds = Feeds(spark, data_dir)
    is_training = col("outbreak_year") < first_scored_year
    holdout = feeds.matches("outbreak_year").filter(~is_training)
    return predict_lags(feeds.matched_cohorts().filter(is_training), holdout)
