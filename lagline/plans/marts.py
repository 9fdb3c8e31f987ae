"""Gold: recall lag and harm by pathogen, year, food and recall class.

Each mart takes pre-aggregated matches: matched cohorts or the output of `count_outbreaks_by_lag`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, grouping_id, lit

from lagline.functions.numbers import rounded_ratio, to_wide_decimal
from lagline.functions.text import first_entry
from lagline.plans import lag_measures as lag
from lagline.plans.staging import IS_HIGH_SEVERITY
from lagline.schemas import HARM_COLUMNS

UNKNOWN_FOOD = "Unknown"
DASHBOARD_FILTERS = (
    "outbreak_year",
    "pathogen_category",
    "food_category",
    "classification",
)


def food_category_or_unknown() -> Column:
    """Return `food_category` with nulls replaced by 'Unknown'."""
    return coalesce("food_category", lit(UNKNOWN_FOOD)).alias("food_category")


def _lag_summary() -> list[Column]:
    return [lag.matched_outbreaks(), lag.rounded_mean_days(), lag.median_days()]


def aggregate_by_pathogen(matches: DataFrame) -> DataFrame:
    """Aggregate lag by pathogen category and first-listed pathogen (not always the matched one)."""
    primary_pathogen = first_entry("pathogen_raw").alias("primary_pathogen")
    return matches.groupBy("pathogen_category", primary_pathogen).agg(
        *_lag_summary(), *lag.min_max_days(), *lag.totals(*HARM_COLUMNS)
    )


def aggregate_by_year(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate lag by outbreak year, with the change in mean from the previous year with matches."""
    yearly_df = matches.groupBy(*scope, "outbreak_year").agg(
        *_lag_summary(), *lag.totals("illnesses", "hospitalizations"), lag.total_days()
    )
    # Each window partition has only one row per year.
    window = Window.partitionBy(*scope).orderBy("outbreak_year")
    days = to_wide_decimal(col("total_days"))
    count = to_wide_decimal(col("matched_outbreaks"))
    prev_days = F.lag(days).over(window)
    prev_count = F.lag(count).over(window)
    yoy_change = rounded_ratio(
        days * prev_count - prev_days * count, count * prev_count
    )
    return yearly_df.withColumn("yoy_change_in_avg_days", yoy_change).drop("total_days")


def aggregate_by_food_category(matches: DataFrame) -> DataFrame:
    """Aggregate lag by food category and pathogen category."""
    return matches.groupBy(food_category_or_unknown(), "pathogen_category").agg(
        *_lag_summary(), *lag.totals(*HARM_COLUMNS)
    )


def aggregate_by_severity(matches: DataFrame) -> DataFrame:
    """Aggregate lag by recall class and pathogen category."""
    is_high_severity = expr(IS_HIGH_SEVERITY).alias("is_high_severity")
    return matches.groupBy("classification", is_high_severity, "pathogen_category").agg(
        *_lag_summary(), *lag.totals(*HARM_COLUMNS)
    )


def build_lag_cube(matches: DataFrame) -> DataFrame:
    """Build a lag cube over the four dashboard filters; `rolled_up` is the grouping id bitmask."""
    filled_df = matches.withColumn("food_category", food_category_or_unknown())
    return (
        lag.count_outbreaks_by_lag(filled_df, *DASHBOARD_FILTERS)
        .cube(*DASHBOARD_FILTERS)
        .agg(
            grouping_id().alias("rolled_up"), *_lag_summary(), *lag.totals("illnesses")
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


class Mart(NamedTuple):
    """A gold table definition: its builder, the match columns it groups by, and its display order."""

    build: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    order: str = "avg_days_to_recall"


MARTS = {
    "mart_lag_by_pathogen": Mart(
        aggregate_by_pathogen, ["pathogen_category", "pathogen_raw"]
    ),
    "mart_lag_by_year": Mart(
        aggregate_by_year, ["outbreak_year"], order="outbreak_year"
    ),
    "mart_lag_by_food_category": Mart(
        aggregate_by_food_category, ["food_category", "pathogen_category"]
    ),
    "mart_recall_severity": Mart(
        aggregate_by_severity, ["classification", "pathogen_category"]
    ),
}
