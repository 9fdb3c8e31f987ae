"""Consecutive global row numbers without a single-partition sort.

The table is split into *blocks*, contiguous ranges of the sort order. A row's number is its position
in its block plus the row count of all preceding blocks, so only one count per block is collected.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    spark_partition_id,
)

from lagline.operators.execution import create_local_df, materialize
from lagline.operators.grouping import null_safe_join

# Limits on block count and rows sorted per task when partitioning by the leading columns' values.
# Exceeding either one triggers the fallback to range partitioning.
MAX_BLOCKS = 50_000
MAX_BLOCK_ROWS = 5_000_000
# Blocks up to this size don't cause stragglers, regardless of skew.
_SMALL_BLOCK_ROWS = 50_000

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 1 << 33

Projection = Callable[[DataFrame], DataFrame]


def number_rows(
    df: DataFrame,
    leading_cols: Sequence[str],
    trailing_cols: Sequence[str],
    output_col: str,
    project: Projection = lambda df: df,
    store: bool = False,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based row number, ordered by `leading_cols` and then `trailing_cols`, nulls last.

    Rows that tie on all sort columns should be exact duplicates, since ties are broken arbitrarily.
    `project` may select or transform columns but must map rows one to one. Set `store` to
    materialize the result eagerly, which is useful when it is read more than once.
    """
    block_counts_df = (
        df.groupBy(*leading_cols).count().orderBy(*map(asc_nulls_last, leading_cols))
    )
    blocks = block_counts_df.take(MAX_BLOCKS + 1)
    counts = [block["count"] for block in blocks]
    rows_per_core = sum(counts) / df.sparkSession.sparkContext.defaultParallelism
    row_limit = min(max(rows_per_core, _SMALL_BLOCK_ROWS), max_block_rows)
    if len(blocks) <= MAX_BLOCKS and max(counts, default=0) <= row_limit:
        numbered_df = project(
            _number_by_value(df, leading_cols, trailing_cols, output_col, blocks)
        )
        return materialize(numbered_df) if store else numbered_df
    return _number_by_range(df, [*leading_cols, *trailing_cols], output_col, project)


def _number_by_value(
    df: DataFrame,
    leading_cols: Sequence[str],
    trailing_cols: Sequence[str],
    output_col: str,
    blocks: list[Row],
) -> DataFrame:
    """Number rows in one shuffle. The blocks are deterministic, so no materialization is needed."""
    offsets = accumulate((block["count"] for block in blocks), initial=0)
    offsets_df = create_local_df(
        df.sparkSession,
        [(*block[:-1], offset) for block, offset in zip(blocks, offsets)],
        f"{df.select(*leading_cols).schema.toDDL()}, _before bigint",
    )
    order_by = ", ".join(f"{column} NULLS LAST" for column in trailing_cols)
    row_number_expr = f"_before + row_number() OVER (PARTITION BY _before ORDER BY {order_by}) AS {output_col}"
    return null_safe_join(df, broadcast(offsets_df), leading_cols).selectExpr(
        row_number_expr, *df.columns
    )


def _number_by_range(
    df: DataFrame, order_cols: Sequence[str], output_col: str, project: Projection
) -> DataFrame:
    """Number rows by range partitioning on all sort columns, which splits hot keys at any scale.

    The source partition id acts as a salt, so even large runs of duplicates are split. The sorted
    rows are materialized once to keep their positions stable across task retries.
    """
    sort_keys = [*map(asc_nulls_last, order_cols), col("_origin")]
    indexed_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(f"monotonically_increasing_id() AS {output_col}", *df.columns)
    )
    indexed_df = materialize(project(indexed_df))

    partition_expr = f"cast({output_col} DIV {_ROWS_PER_PARTITION} AS int)"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_expr)).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=1)
    )
    row_number_expr = (
        f"array({offsets_sql})[{partition_expr}] + {output_col} % {_ROWS_PER_PARTITION}"
    )
    return indexed_df.withColumn(output_col, expr(row_number_expr))
