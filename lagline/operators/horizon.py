"""Forward as-of join from month starts, implemented as aggregations and an equi-join on date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, explode, expr, trunc

from lagline.functions.dates import window_starts_containing
from lagline.operators.grouping import get_first_rows


def explode_windows(
    events: DataFrame, date_col: str, horizon_days: int, start_col: str
) -> DataFrame:
    """Explode each event into one row per month start (`start_col`) whose horizon contains it.

    A 180-day horizon produces at most six rows per event. Events with a null date are dropped.
    """
    return events.withColumn(
        start_col, explode(window_starts_containing(date_col, horizon_days))
    )


def filter_to_earliest_days(
    events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Prefilter events to the earliest date per key and month, allowing a few false positives.

    A hash aggregate finds those dates, so sort-based tie-breaking only runs on a few rows. The
    broadcast table has at most one row per calendar day, holding a bitmask of key hashes.
    """
    key_bit = expr(f"shiftleft(1L, int(xxhash64({', '.join(keys)}) & 63))")
    min_dates = events.groupBy(trunc(date_col, "month"), *keys).agg(
        F.min(date_col).alias(date_col)
    )
    date_masks = min_dates.groupBy(date_col).agg(bit_or(key_bit).alias("_first_for"))
    joined_df = events.join(broadcast(date_masks), date_col)
    return joined_df.filter(col("_first_for").bitwiseAND(key_bit) != 0).select(
        *events.columns
    )


def get_candidates_per_window(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    horizon_days: int,
    start_col: str,
) -> DataFrame:
    """Apply `explode_windows` to only the events that could be first in a window.

    `order_by[0]` is the event date column. Only a month's first event can be the first after a
    month start, so events are reduced to one per key and month before being exploded or shuffled,
    no matter how many share a date.
    """
    with_month_df = events.withColumn("_month", trunc(order_by[0], "month"))
    first_per_month_df = get_first_rows(
        with_month_df, ["_month", *keys], order_by
    ).drop("_month")
    return explode_windows(first_per_month_df, order_by[0], horizon_days, start_col)


def get_first_per_window(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    horizon_days: int,
    start_col: str,
) -> DataFrame:
    """Return the first event within the horizon for each key and month start.

    `order_by[0]` is the event date column.
    """
    candidates = get_candidates_per_window(
        events, keys, order_by, horizon_days, start_col
    )
    return get_first_rows(candidates, [start_col, *keys], order_by)
