"""Exact arithmetic on counts and sums."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when


def to_wide_decimal(integer: Column) -> Column:
    """Cast an integer to a 38-digit decimal so that products of counts can't overflow."""
    return integer.cast("decimal(38, 0)")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to one decimal place, rounding half away from zero; never returns -0.0.

    The denominator must be positive. Rounding uses integer division, because floating point would
    round a difference of means such as 0.35 - 0.2 incorrectly.
    """
    dividend = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", dividend * 20 + rounding_offset, divisor * 2) / 10
