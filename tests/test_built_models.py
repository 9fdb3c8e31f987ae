"""Test reports, audits and keyword map changes against a built warehouse."""

import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lagline import queries
from lagline.changes.keyword_map import replace_keyword_map
from lagline.jobs.build import LAYERS, BuildError, StaleModelError
from lagline.operators.grouping import union_by_name
from lagline.plans.marts import MARTS
from lagline.quality.audit import PRIMARY_KEYS
from lagline.sinks.warehouse import Warehouse
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    inject_failure,
    read_rows,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("built"))
    queries.build_all_models(spark, awkward_dir, root)
    return root


@pytest.fixture
def built(built_dir, warehouse) -> Warehouse:
    """Return a copy of the built warehouse that a test can safely modify."""
    shutil.copytree(built_dir, warehouse.root)
    return warehouse


def corrupt_table(warehouse: Warehouse, name: str, transform) -> None:
    target = warehouse.table(LAYERS[name], name)
    target.replace(transform(target.read()), target.last_commit.mark)


@pytest.mark.parametrize(
    "name",
    [
        "quality_report",
        "tag_outbreaks",
        "lag_by_category",
        "class_one_lag",
        "lag_by_period",
        "lag_since_year",
        "slowest_food_categories",
        "lag_by_each_pathogen",
        "lag_change_by_pathogen",
        "keyword_map_usage",
        "match_ambiguity",
        "match_on_food_vehicle",
        "match_placebo_baseline",
        "duplicate_outbreak_reports",
        "recall_wait_curve",
        "lag_by_state",
        "lag_rolling_trend",
        "recall_claim_counts",
        "match_coverage",
        "pathogen_month_panel",
    ],
)
def test_reports_read_built_models(spark, awkward_dir, built_dir, name):
    report = getattr(queries, name)(spark, built_dir)
    assert not any("raw_outbreaks" in file for file in report.inputFiles())
    assert_same_rows(report, run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "match_review_sample",
        "predict_recall_lag",
        "dashboard_lag_cube",
        "mart_recall_severity",
    ],
)
def test_built_models_and_raw_tables_give_same_results(
    spark, awkward_dir, built_dir, name
):
    job = getattr(queries, name)
    assert_same_rows(job(spark, built_dir), job(spark, awkward_dir))


def test_audit_of_unmodified_build_matches_reference(spark, awkward_dir, built_dir):
    audit = {
        row.model: row for row in queries.audit_built_models(spark, built_dir).collect()
    }
    assert audit.keys() == PRIMARY_KEYS.keys()
    for name, primary_key in PRIMARY_KEYS.items():
        rows = collect_rows(run_reference_sql(name, awkward_dir))
        key_counts = Counter(
            tuple(row[column] for column in primary_key) for row in rows
        )
        null_count = sum(n for values, n in key_counts.items() if None in values)
        duplicate_count = sum(
            n for values, n in key_counts.items() if None not in values and n > 1
        )
        failure_counts = {
            "stage_recalls": len(
                run_reference_sql("quality_gate_recalls", awkward_dir)
            ),
            "stage_outbreaks": sum(row.get("outbreak_date") is None for row in rows),
        }
        violations = (
            null_count,
            duplicate_count,
            failure_counts.get(name, 0),
            None if name in failure_counts else 0,
        )
        assert audit[name] == (
            LAYERS[name],
            name,
            len(rows),
            *violations,
            not any(violations),
        )


def test_corrupted_models_are_detected(spark, built):
    matched_id = built.table("silver", "match_first_recall").read().first().outbreak_id
    is_target = col("outbreak_id") == matched_id
    corrupt_table(
        built, "stage_outbreaks", lambda df: union_by_name(df, df.filter(is_target))
    )
    corrupt_table(
        built, "mart_lag_by_year", lambda df: df.orderBy("outbreak_year").offset(2)
    )
    report = queries.quality_report(spark, built.root)
    assert (
        report.filter("column_name = 'outbreak_id' AND rule = 'unique'")
        .first()
        .failing_rows
        == 2
    )
    audit = {
        row.model: row
        for row in queries.audit_built_models(spark, built.root).collect()
    }
    mismatches = {
        name: row.mismatched_rows for name, row in audit.items() if row.mismatched_rows
    }
    assert audit["stage_outbreaks"].repeated_key_rows == 2
    assert mismatches == {"match_first_recall": 1, "mart_lag_by_year": 2}


def test_stale_models_are_not_used(spark, awkward_dir, built):
    queries.load_raw_outbreaks(spark, awkward_dir, built.root)
    latest_snapshot = brute_force.read_outbreak_snapshots(awkward_dir)[
        awkward.RUN_DATES[-1]
    ]
    for name in ("tag_outbreaks", "lag_by_category"):
        expected = run_reference_sql(name, awkward_dir, raw_outbreaks=latest_snapshot)
        assert_same_rows(getattr(queries, name)(spark, built.root), expected)
    with pytest.raises(
        StaleModelError, match="stage_outbreaks .* older than its raw load"
    ):
        queries.audit_built_models(spark, built.root)


def test_audit_requires_built_models(spark, awkward_dir):
    with pytest.raises(StaleModelError, match="No models"):
        queries.audit_built_models(spark, awkward_dir)


def test_adding_misspellings_matches_full_rebuild_with_new_map(
    spark, sample_dir, warehouse
):
    old_map = read_rows(sample_dir, "pathogen_mapping")
    new_map = old_map + [
        row | {"fda_keyword": near_miss["word"]}
        for near_miss in collect_rows(
            run_reference_sql("keyword_near_misses", sample_dir)
        )
        for row in old_map
        if row["fda_keyword"].lower() == near_miss["keyword"]
    ]
    queries.build_all_models(spark, sample_dir, warehouse.root)
    report = queries.apply_keyword_map_change(spark, warehouse.root).collect()

    def count_row_occurrences(name: str, mapping: list[dict]) -> Counter:
        is_map = name == "pathogen_mapping"
        rows = (
            mapping
            if is_map
            else run_reference_sql(name, sample_dir, pathogen_mapping=mapping)
        )
        return Counter(tuple(row.values()) for row in collect_rows(rows))

    for name, layer in LAYERS.items():
        old, new = count_row_occurrences(name, old_map), count_row_occurrences(
            name, new_map
        )
        counts = (rows.total() for rows in (old, new, new - old, old - new))
        assert (layer, name, layer != "bronze", *counts) in report
    assert len(report) == len(LAYERS) and len(new_map) > len(old_map)
    assert warehouse.table("bronze", "stage_outbreaks").last_commit.version == 0
    expected = run_reference_sql(
        "lag_by_category", sample_dir, pathogen_mapping=new_map
    )
    assert_same_rows(queries.lag_by_category(spark, warehouse.root), expected)


def test_keyword_map_change_is_resumable_and_idempotent(spark, built, monkeypatch):
    reduced_map = table(spark, "pathogen_mapping", awkward.KEYWORDS[:2])
    with monkeypatch.context() as patch, pytest.raises(BuildError):
        patch.setitem(
            MARTS,
            "mart_lag_by_year",
            MARTS["mart_lag_by_year"]._replace(build=inject_failure),
        )
        replace_keyword_map(built, reduced_map)
    has_changes = "rows_added + rows_removed > 0"
    retry_report = replace_keyword_map(built, reduced_map).filter(has_changes)
    assert [row.model for row in retry_report.collect()] == ["mart_lag_by_year"]
    assert replace_keyword_map(built, reduced_map).filter(has_changes).isEmpty()
