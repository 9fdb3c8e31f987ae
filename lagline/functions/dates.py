"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    expr,
    last_day,
    sequence,
    when,
)


def month_starts(start_date: Column, end_date: Column) -> Column:
    """Return an array of the month start dates between two dates, inclusive."""
    first_month = date_add(last_day(date_sub(start_date, 1)), 1)
    months = sequence(first_month, end_date, expr("INTERVAL 1 MONTH"))
    return when(first_month <= end_date, months).otherwise(array())


def window_starts_containing(date_col: str, horizon_days: int) -> Column:
    """Return the month starts that fall 0 to `horizon_days` days before the date.

    Exploding the array turns a date range join against month starts into an equi-join.
    """
    return month_starts(date_sub(date_col, horizon_days), col(date_col))
