"""Exact lag statistics, as aggregate expressions weighted by the `outbreaks` column.

A lag is an integer number of days within the horizon, so any group of matches reduces to a few
hundred counts, which also bounds the median's aggregation state. A null lag represents unmatched
outbreaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt, try_divide

from lagline.functions.numbers import rounded_ratio, to_wide_decimal
from lagline.schemas import HARM_COLUMNS


def count_outbreaks(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count `outbreaks` and sum any harm columns, grouped by `keys`.

    If `df` already has an `outbreaks` column, it is summed instead of counting rows.
    """
    count_expr = "sum(outbreaks)" if "outbreaks" in df.columns else "count(*)"
    harm_sums = [
        expr(f"sum({name}) AS {name}") for name in HARM_COLUMNS if name in df.columns
    ]
    return df.groupBy(*keys).agg(expr(f"{count_expr} AS outbreaks"), *harm_sums)


def count_outbreaks_by_lag(matches: DataFrame, *keys: str | Column) -> DataFrame:
    """Apply `count_outbreaks`, grouping by `keys` and `days_to_recall`."""
    return count_outbreaks(matches, *keys, "days_to_recall")


def matched_outbreaks() -> Column:
    """Return the number of outbreaks with a non-null lag."""
    count_expr = "coalesce(sum(if(days_to_recall IS NULL, 0, outbreaks)), 0)"
    return expr(count_expr).alias("matched_outbreaks")


def match_rate() -> Column:
    """Return the fraction of outbreaks that are matched, or null if there are no outbreaks."""
    return try_divide(matched_outbreaks(), F.sum("outbreaks")).alias("match_rate")


def total_days() -> Column:
    """Return the sum of lags over all outbreaks."""
    return expr("sum(days_to_recall * outbreaks)").alias("total_days")


def mean_days() -> Column:
    """Return the mean lag, or null if there are no matches."""
    return try_divide(total_days(), matched_outbreaks()).alias("avg_days_to_recall")


def rounded_mean_days() -> Column:
    """Return the mean lag to one decimal place, rounding half away from zero."""
    return rounded_ratio(total_days(), matched_outbreaks()).alias("avg_days_to_recall")


def stddev_days() -> Column:
    """Return the sample standard deviation from integer sums, or null for a single outbreak."""
    count = to_wide_decimal(matched_outbreaks())
    sum_days = to_wide_decimal(total_days())
    sum_squares = to_wide_decimal(
        expr("sum(days_to_recall * days_to_recall * outbreaks)")
    )
    variance_numerator = (count * sum_squares - sum_days * sum_days).cast("double")
    return sqrt(try_divide(variance_numerator, count * (count - 1))).alias(
        "stddev_days"
    )


def median_days() -> Column:
    """Return the median lag, averaging the two middle values for an even count."""
    return expr("percentile(days_to_recall, 0.5, outbreaks)").alias(
        "median_days_to_recall"
    )


def min_max_days() -> list[Column]:
    """Return the minimum and maximum lag."""
    return [
        F.min("days_to_recall").alias("min_days_to_recall"),
        F.max("days_to_recall").alias("max_days_to_recall"),
    ]


def match_rate_and_lag_metrics(count_alias: str = "outbreaks") -> list[Column]:
    """Return the total and matched outbreak counts, mean and median lag, and match rate."""
    total_outbreaks = F.sum("outbreaks").alias(count_alias)
    return [
        total_outbreaks,
        matched_outbreaks(),
        mean_days(),
        median_days(),
        match_rate(),
    ]


def totals(*columns: str) -> list[Column]:
    """Return each column's sum as `total_<name>`, which is null if all its values are null."""
    return [F.sum(name).alias(f"total_{name}") for name in columns]
