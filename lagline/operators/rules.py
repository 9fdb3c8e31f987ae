"""Declarative data quality rules for columns: unique, not null and accepted values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from lagline.operators.execution import materialize_lookup
from lagline.operators.grouping import null_safe_join, union_by_name

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    """A data quality rule on a single column. Nulls violate only not-null rules."""

    name: str
    kind: str
    column: str
    accepted: Sequence[str] = ()

    def suspects(self) -> Column:
        """Return a predicate for violations, or for candidate violations of a uniqueness rule."""
        value = col(self.column)
        if self.kind == UNIQUE:
            return value.isNotNull()
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.isin(*self.accepted)
        raise ValueError(f"Unknown kind of rule: {self.kind!r}")


def _rule_columns(rules: Sequence[Rule]) -> list[Column]:
    """Return the `column_name` and `rule` columns, looked up by the rule index in `place`."""
    columns = [rule.column for rule in rules]
    kinds = [rule.kind for rule in rules]
    return [
        get(lit(columns), "place").alias("column_name"),
        get(lit(kinds), "place").alias("rule"),
    ]


def find_failing_values(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's failing values as strings, with `failing_rows` counts, in a single scan."""
    candidates = [
        when(
            rule.suspects(),
            struct(
                lit(index).alias("place"),
                col(rule.column).cast("string").alias("value"),
            ),
        )
        for index, rule in enumerate(rules)
    ]
    max_allowed_rows = get(lit([int(rule.kind == UNIQUE) for rule in rules]), "place")
    return (
        rows.select(inline(array(*candidates)))
        .filter("place IS NOT NULL")
        .groupBy("place", "value")
        .agg(count("*").alias("failing_rows"))
        .filter(col("failing_rows") > max_allowed_rows)
        .select(*_rule_columns(rules), "value", "failing_rows")
    )


def check_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its `failures`, `failing_rows` and whether it `passed`.

    `failures` counts null rows for a not-null rule, and distinct failing values for other rules.
    """
    rule_indices_df = rows.sparkSession.range(0, len(rules), 1, 1).selectExpr(
        "int(id) AS place"
    )
    all_rules_df = rule_indices_df.select(
        *_rule_columns(rules), lit(0).alias("failing_rows")
    )
    failures_expr = f"sum(if(rule = '{NOT_NULL}', failing_rows, least(failing_rows, 1))) AS failures"
    return (
        union_by_name(find_failing_values(rows, rules), all_rules_df)
        .groupBy("column_name", "rule")
        .agg(expr(failures_expr), F.sum("failing_rows").alias("failing_rows"))
        .withColumn("passed", col("failures") == 0)
    )


def with_failed_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `failed_rules`, the comma-separated names of the rules that each row violates.

    Only duplicate values are joined back, so the input isn't shuffled as long as they are few.
    """
    flagged_df, failed_names = rows, []
    for rule in rules:
        is_violation = rule.suspects()
        if rule.kind == UNIQUE:
            count_col = f"_copies_of_{rule.column}"
            counts_df = (
                rows.filter(is_violation)
                .groupBy(rule.column)
                .agg(count("*").alias(count_col))
            )
            is_violation = col(count_col) > 1
            flagged_df = null_safe_join(
                flagged_df,
                materialize_lookup(counts_df.filter(is_violation)),
                [rule.column],
                "left",
            )
        failed_names.append(when(is_violation, rule.name))
    return flagged_df.select(
        *rows.columns, concat_ws(",", *failed_names).alias("failed_rules")
    )
