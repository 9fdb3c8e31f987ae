"""Audit stored warehouse models: primary keys, data quality rules and cross-layer consistency."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from lagline.jobs.build import LAYERS, build_mart, open_models
from lagline.operators.execution import create_local_df, run_concurrently
from lagline.operators.grouping import count_changes
from lagline.operators.rules import with_failed_rules
from lagline.plans.matching import PathogenMap, match_recalls
from lagline.quality.declared import OUTBREAK_RULES, RECALL_RULES
from lagline.sinks.warehouse import BRONZE, GOLD, SILVER, Warehouse

PRIMARY_KEYS = {
    "stage_recalls": ["recall_number"],
    "stage_outbreaks": ["outbreak_id"],
    "match_first_recall": ["outbreak_id"],
    "mart_lag_by_pathogen": ["pathogen_category", "primary_pathogen"],
    "mart_lag_by_year": ["outbreak_year"],
    "mart_lag_by_food_category": ["food_category", "pathogen_category"],
    "mart_recall_severity": ["classification", "pathogen_category"],
}

_RULES = {"stage_recalls": RECALL_RULES, "stage_outbreaks": OUTBREAK_RULES}
_FAILURE_COLUMNS = (
    "null_key_rows",
    "repeated_key_rows",
    "rule_failing_rows",
    "mismatched_rows",
)


def _count_key_violations(df: DataFrame, key_columns: Sequence[str]) -> list[int]:
    """Count all rows, rows with a null key column, and rows with a duplicate non-null key."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key_columns)
    conditions = ("true", has_null, f"NOT ({has_null}) AND count > 1")
    sum_exprs = (
        f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
        for condition in conditions
    )
    return list(df.groupBy(*key_columns).count().selectExpr(*sum_exprs).first())


def _count_mismatches(models: dict[str, DataFrame], name: str) -> int | None:
    """Count a model's missing and extra rows by recomputing it from its stored upstream models."""
    if LAYERS[name] == BRONZE:
        return None
    if LAYERS[name] == SILVER:
        pathogens = PathogenMap(models["pathogen_mapping"])
        expected = match_recalls(
            models["stage_outbreaks"], models["stage_recalls"], pathogens
        )
    else:
        expected = build_mart(name, models["match_first_recall"])
    changes = count_changes(expected, models[name]).first()
    return changes.rows_added + changes.rows_removed


def _audit_model(models: dict[str, DataFrame], name: str) -> tuple:
    df = models[name]
    invalid_count = (
        with_failed_rules(df, _RULES.get(name, ())).filter("failed_rules <> ''").count()
    )
    return (
        LAYERS[name],
        name,
        *_count_key_violations(df, PRIMARY_KEYS[name]),
        invalid_count,
        _count_mismatches(models, name),
    )


def audit_built_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored model against its primary key, quality rules and upstream layer.

    Detects tables corrupted after the build; use `all_passed` for the overall result.
    The audit is read-only and raises if any model is missing or stale.
    """
    models = open_models(Warehouse(spark, data_dir), [BRONZE, SILVER, GOLD])
    rows = run_concurrently(
        spark, *(partial(_audit_model, models, name) for name in PRIMARY_KEYS)
    )
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("row_count", *_FAILURE_COLUMNS)
    )
    report = create_local_df(
        spark, rows, f"layer string, model string, {counts_schema}"
    )
    return report.withColumn("passed", greatest(*_FAILURE_COLUMNS) == 0)
