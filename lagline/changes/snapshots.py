"""Diffs between consecutive weekly snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_set, expr, lit, sort_array

from lagline.operators.execution import materialize
from lagline.operators.grouping import null_safe_join, union_by_name
from lagline.schemas import OUTBREAK_COLUMNS, RECALL_COLUMNS
from lagline.sources.outbreak_exports import food_records, parse_exports
from lagline.sources.recall_files import extract_recall_records, parse_files
from lagline.sources.tables import read_table, run_dates

_COMPARISON = ("run_date", "previous_run_date")


def count_records_per_snapshot(
    records: DataFrame, columns: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Count each distinct record's `copies_before` and `copies_after` for consecutive `dates`.

    A record counts as "after" for its own date and as "before" for the next, so all snapshot pairs
    are compared in a single aggregation without a join.
    """
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    date_array = f"cast(array({date_literals}) AS array<date>)"
    return (
        records.selectExpr(
            *columns, f"int(array_position({date_array}, run_date)) - 1 AS week"
        )
        .selectExpr("*", "explode(array(week, week + 1)) AS later_week")
        .filter(f"later_week BETWEEN 1 AND {len(dates) - 1}")
        .groupBy("later_week", *columns)
        .agg(
            expr("count_if(week < later_week) AS copies_before"),
            expr("count_if(week = later_week) AS copies_after"),
        )
        .selectExpr(
            f"get({date_array}, later_week) AS run_date",
            f"get({date_array}, later_week - 1) AS previous_run_date",
            "* EXCEPT (later_week)",
        )
    )


def outbreak_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outbreak reports added or removed each week, comparing whole rows."""
    files = read_table(spark, data_dir, "outbreak_files")
    records = food_records(parse_exports(files))
    record_counts = count_records_per_snapshot(
        records, OUTBREAK_COLUMNS, run_dates(files)
    )
    return record_counts.filter("copies_before <> copies_after")


def changed_recalls(records: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the recall numbers added, removed or changed between consecutive snapshots.

    A recall number may have many records; a column has changed if one of its values appears in
    only one of the two snapshots. Only numbers with a record unique to one snapshot can have
    changed, so only their records are unpivoted.
    """
    keyed_records = records.filter("recall_number <> ''")
    versions = materialize(
        count_records_per_snapshot(keyed_records, RECALL_COLUMNS, dates)
    )
    keys = [*_COMPARISON, "recall_number"]
    presence_flags = [
        expr("max(copies_before) > 0 AS was_there"),
        expr("max(copies_after) > 0 AS is_there"),
    ]
    has_diff = expr("min(least(copies_before, copies_after)) = 0 AS differs")
    diff_keys = materialize(
        versions.groupBy(*keys).agg(*presence_flags, has_diff).filter("differs")
    )

    value_columns = [name for name in RECALL_COLUMNS if name != "recall_number"]
    changed = (
        null_safe_join(
            versions, diff_keys.filter("was_there AND is_there"), keys, "left_semi"
        )
        .unpivot(
            [*keys, "copies_before", "copies_after"], value_columns, "name", "value"
        )
        .groupBy(*keys, "name", "value")
        .agg(*presence_flags)
        .filter("was_there <> is_there")
        .groupBy(*keys, lit("changed").alias("change"))
        .agg(array_join(sort_array(collect_set("name")), ",").alias("changed_columns"))
    )
    added_or_removed = diff_keys.filter("was_there <> is_there").selectExpr(
        *keys, "if(is_there, 'added', 'removed') AS change"
    )
    return union_by_name(changed, added_or_removed).select(
        "run_date", "recall_number", "previous_run_date", "change", "changed_columns"
    )


def recall_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recalls added, removed or changed each week, with the columns that changed."""
    files = read_table(spark, data_dir, "recall_files")
    return changed_recalls(extract_recall_records(parse_files(files)), run_dates(files))
