"""Detection of unparseable raw dates and numbers, and strict-mode validation for staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lagline.functions.parsing import (
    compact_date,
    is_month,
    is_year,
    parse_rounded_integer,
)
from lagline.operators.grouping import union_by_name
from lagline.plans.staging import OUTBREAK_FILTER, RECALL_DATES, RECALL_FILTER
from lagline.schemas import HARM_COLUMNS
from lagline.sources.tables import read_table

_STAGING_FILTERS = {"raw_recalls": RECALL_FILTER, "raw_outbreaks": OUTBREAK_FILTER}
_PARSE_CHECKS = {
    "raw_recalls": {name: f"{compact_date(name)} IS NOT NULL" for name in RECALL_DATES},
    "raw_outbreaks": {
        "year": is_year(parse_rounded_integer("year")),
        "month": is_month(parse_rounded_integer("month")),
        **{name: f"{parse_rounded_integer(name)} IS NOT NULL" for name in HARM_COLUMNS},
    },
}


class UnparseableValueError(ValueError):
    """Raised in strict mode when a date, year or month can't be parsed."""


def find_unparseable_values(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per unparseable value in the raw rows that pass the staging filter.

    Harm counts are parsed leniently by design, so only the other columns fail a strict run.
    """
    checks = _PARSE_CHECKS[table_name]
    invalid_exprs = (
        f"if({is_valid}, NULL, {name}) AS {name}" for name, is_valid in checks.items()
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in checks)
    return (
        raw_df.filter(_STAGING_FILTERS[table_name])
        .selectExpr(*invalid_exprs)
        .selectExpr(
            f"'{table_name}' AS table_name",
            f"stack({len(checks)}, {stack_args}) AS (column_name, raw_value)",
        )
        .filter("raw_value IS NOT NULL")
        .withColumn("stops_strict_run", ~col("column_name").isin(*HARM_COLUMNS))
    )


def require_parseable(raw_df: DataFrame, table_name: str) -> None:
    """Raise on an unparseable date, year or month, so a strict run fails before publishing."""
    failure = (
        find_unparseable_values(raw_df, table_name).filter("stops_strict_run").first()
    )
    if failure:
        raise UnparseableValueError(
            f"{table_name}.{failure.column_name} holds the unreadable value {failure.raw_value!r}"
        )


def strict_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value that staging converts to null, and flag those that fail strict mode."""
    failure_dfs = (
        find_unparseable_values(read_table(spark, data_dir, name), name)
        for name in _PARSE_CHECKS
    )
    keys = ("table_name", "column_name", "raw_value")
    return (
        union_by_name(*failure_dfs)
        .groupBy(*keys, "stops_strict_run")
        .agg(count("*").alias("row_count"))
        .select(*keys, "row_count", "stops_strict_run")
    )
