"""The nine data quality rules for the staged feeds, used for reporting and as a quality gate."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lagline.operators.execution import materialize_lookup, run_concurrently
from lagline.operators.grouping import null_safe_join, union_by_name
from lagline.operators.rules import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Rule,
    check_rules,
    find_failing_values,
    with_failed_rules,
)
from lagline.plans.feeds import Feeds
from lagline.schemas import RECALL_CLASSES
from lagline.sinks.warehouse import BRONZE, Warehouse

RECALL_RULES = (
    Rule("number_null", NOT_NULL, "recall_number"),
    Rule("number_repeated", UNIQUE, "recall_number"),
    Rule("date_null", NOT_NULL, "recall_initiation_date"),
    Rule("class_not_accepted", ACCEPTED_VALUES, "classification", RECALL_CLASSES),
    Rule("firm_null", NOT_NULL, "recalling_firm"),
)
OUTBREAK_RULES = (
    Rule("id_null", NOT_NULL, "outbreak_id"),
    Rule("id_repeated", UNIQUE, "outbreak_id"),
    Rule("date_null", NOT_NULL, "outbreak_date"),
    Rule("pathogen_null", NOT_NULL, "pathogen_raw"),
)


def _run_per_model(
    check_fn: Callable[[DataFrame, Sequence[Rule]], DataFrame],
    recalls: DataFrame,
    outbreaks: DataFrame,
) -> DataFrame:
    return union_by_name(
        check_fn(recalls, RECALL_RULES).selectExpr("'stage_recalls' AS model", "*"),
        check_fn(outbreaks, OUTBREAK_RULES).selectExpr(
            "'stage_outbreaks' AS model", "*"
        ),
    )


def check_staged(recalls: DataFrame, outbreaks: DataFrame) -> DataFrame:
    """Return the result of every data quality rule, without stopping at the first failure."""
    return _run_per_model(check_rules, recalls, outbreaks)


def all_passed(report: DataFrame) -> bool:
    """Return True if no rule in the report failed."""
    return report.filter("NOT passed").isEmpty()


def _load_staged_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feeds = Feeds(spark, data_dir)
    return feeds.recalls(), feeds.numbered_outbreaks()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine quality rules on the staged feeds; use `all_passed` for the overall result."""
    return check_staged(*_load_staged_feeds(spark, data_dir))


def quality_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate each rule, to help troubleshoot a failing report."""
    return _run_per_model(find_failing_values, *_load_staged_feeds(spark, data_dir))


def quarantine_invalid_recalls(warehouse: Warehouse, recalls: DataFrame) -> DataFrame:
    """Write `bronze.passed_recalls` and `bronze.quarantined_recalls`; return the latter."""
    checked_df = with_failed_rules(recalls, RECALL_RULES)
    is_valid = col("failed_rules") == ""
    valid_df = checked_df.filter(is_valid).drop("failed_rules")
    invalid_df = checked_df.filter(~is_valid)
    _, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(BRONZE, "passed_recalls", valid_df),
        lambda: warehouse.write(BRONZE, "quarantined_recalls", invalid_df),
    )
    return quarantined_df


def quality_gate_recalls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged recalls and return them with the rules they failed."""
    recalls = Feeds(spark, data_dir).recalls("ingested_at")
    return quarantine_invalid_recalls(Warehouse(spark, warehouse_dir), recalls).select(
        "recall_number",
        "recall_initiation_date",
        "classification",
        "recalling_firm",
        "failed_rules",
    )


def find_duplicate_recall_numbers(recalls: DataFrame) -> DataFrame:
    """Count the distinct `versions` and `firms` for each duplicated recall number.

    Keys are counted first, so only the few rows with a duplicate key are compared on all columns.
    """
    counts = (
        recalls.filter("recall_number IS NOT NULL").groupBy("recall_number").count()
    )
    duplicate_keys = materialize_lookup(
        counts.filter("count > 1").select("recall_number")
    )
    return (
        null_safe_join(recalls, duplicate_keys, ["recall_number"], "left_semi")
        .groupBy(*recalls.columns)
        .count()
        .groupBy("recall_number")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            count_distinct("recalling_firm").alias("firms"),
            F.min("recall_initiation_date").alias("first_date"),
            F.max("recall_initiation_date").alias("last_date"),
        )
    )


def quality_duplicate_recall_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated recall numbers, distinguishing exact duplicates from conflicting records."""
    return find_duplicate_recall_numbers(Feeds(spark, data_dir).recalls())
