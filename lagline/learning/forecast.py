"""Forecast a year of monthly outbreaks per pathogen as recent level times seasonal index."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    month,
    row_number,
    try_divide,
    when,
)

from lagline.analyses.series import outbreak_series
from lagline.plans.feeds import Feeds

# Exponential decay factors per year. The level drifts, whereas seasonality is nearly stable.
LEVEL_DECAY = 0.6
SEASON_DECAY = 0.95
# Additive smoothing for monthly means; dampens seasonality for pathogens with few outbreaks.
SEASON_DAMPING = 0.25


def _past_mean(decay: float) -> Column:
    """Return the exponentially weighted mean count over the years before the holdout year."""
    weight = when(col("years_back") > 0, F.pow(lit(decay), "years_back"))
    return try_divide(F.sum(weight * col("outbreaks")), F.sum(weight))


def backtest_last_year(series: DataFrame) -> DataFrame:
    """Forecast the last 12 months of each gap-free series from the preceding months.

    Series under 24 months are dropped. Each window partition is one pathogen, one row per month.
    """
    by_pathogen = Window.partitionBy("pathogen_keyword")
    months_back = row_number().over(by_pathogen.orderBy(desc("month_start"))) - 1
    seasonal_index = (col("usual") + SEASON_DAMPING) / (
        avg("usual").over(by_pathogen) + SEASON_DAMPING
    )
    return (
        series.withColumn("years_back", floor(months_back / 12))
        .withColumn("months", count("*").over(by_pathogen))
        .filter("months >= 24")
        .groupBy("pathogen_keyword", month("month_start").alias("calendar_month"))
        .agg(
            F.max("month_start").alias("month_start"),
            expr("sum(if(years_back = 0, outbreaks, 0)) AS actual_outbreaks"),
            expr("sum(if(years_back = 1, outbreaks, 0)) AS year_before_outbreaks"),
            _past_mean(LEVEL_DECAY).alias("recent"),
            _past_mean(SEASON_DECAY).alias("usual"),
        )
        .withColumn(
            "forecast_outbreaks", avg("recent").over(by_pathogen) * seasonal_index
        )
        .drop("calendar_month", "recent", "usual")
    )


def forecast_monthly_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's monthly outbreaks per pathogen, alongside the actual counts."""
    feeds = Feeds(spark, data_dir)
    return backtest_last_year(outbreak_series(feeds.cohorts(), feeds.pathogens))
