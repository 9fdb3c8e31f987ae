"""Skew-tolerant helpers for selecting rows per group and joining group results back to rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last."""
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in order_by)
    return F.expr(f"struct({fields})")


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and `order_by` columns of each group's first row (ascending, nulls last).

    Uses an aggregate instead of a window function, so each task shuffles only one row per group.
    """
    order_by = [name for name in order_by if name not in keys]
    if len(order_by) == 1:
        return df.groupBy(*keys).agg(F.min(order_by[0]).alias(order_by[0]))
    first_df = df.groupBy(*keys).agg(F.min(sort_key(order_by)).alias("first"))
    return first_df.selectExpr(*keys, *(f"first.{name}" for name in order_by))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest `version_cols` per group, using partial aggregation."""
    fields = [
        *version_cols,
        *(name for name in df.columns if name not in (*keys, *version_cols)),
    ]
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(fields)})) AS latest")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle and
    no downstream operator relies on that partitioning. Null-safe join keys guarantee both, even
    next to an aggregation on the same keys.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.expr(f"{key} <=> {alias}") for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def count_changes(
    before: DataFrame, after: DataFrame, *keys: str, **summed: str
) -> DataFrame:
    """Compute `rows_before`, `rows_after`, `rows_added` and `rows_removed`, grouped by `keys`.

    Full rows are compared with null-safe equality, and duplicates are counted. An updated row
    counts as both added and removed. With no keys, the result has exactly one row. `summed` maps
    additional output column names to the columns to sum over `after`.
    """
    combined_df = union_by_name(before, after.withColumn("_after", lit(True)))
    row_counts = combined_df.groupBy(*before.columns).agg(
        F.expr("count_if(_after IS NULL) AS _old"), F.expr("count_if(_after) AS _new")
    )
    metrics = {
        "rows_before": "_old",
        "rows_after": "_new",
        "rows_added": "greatest(_new - _old, 0)",
        "rows_removed": "greatest(_old - _new, 0)",
        **{name: f"_new * {column}" for name, column in summed.items()},
    }
    agg_exprs = (
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in metrics.items()
    )
    return row_counts.groupBy(*keys).agg(*agg_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
