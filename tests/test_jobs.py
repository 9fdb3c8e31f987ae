"""Tests for the load, build, weekly and backfill jobs, including reruns and failure handling."""

from datetime import date

import pytest

from lagline import queries
from lagline.jobs import load, weekly
from lagline.jobs.build import LAYERS, BuildError, StaleModelError
from lagline.plans.marts import MARTS
from lagline.sinks.dated import MissingSnapshotError
from lagline.sources.tables import read_table
from tests import brute_force
from tests.awkward import RUN_DATES
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    run_reference_sql,
    inject_failure,
    collect_rows,
)

FIRST, SECOND, THIRD = RUN_DATES
SNAPSHOT_READERS = {
    "recalls": brute_force.read_recall_snapshots,
    "outbreaks": brute_force.read_outbreak_snapshots,
}


def expected_weekly_inputs(
    data_dir: str, run_date: date | None = None
) -> dict[str, list[dict]]:
    """Return the rows that a weekly run should load, keyed by raw table name."""
    outbreaks = brute_force.read_outbreak_snapshots(data_dir)
    run_date = run_date or max(outbreaks, default=None)
    recalls = [
        row
        for row in brute_force.read_fetched_records(data_dir)
        if row["run_date"] == run_date
    ]
    return {"raw_recalls": recalls, "raw_outbreaks": outbreaks.get(run_date, [])}


@pytest.mark.parametrize("feed", SNAPSHOT_READERS)
def test_loads_latest_snapshot(spark, data_dir, feed):
    snapshots = SNAPSHOT_READERS[feed](data_dir)
    loaded_df = getattr(queries, f"load_raw_{feed}")(spark, data_dir)
    assert_same_rows(
        loaded_df.drop("ingested_at"), snapshots[max(snapshots)] if snapshots else []
    )
    assert loaded_df.filter("ingested_at IS NULL").isEmpty()
    assert_same_rows(spark.table(f"raw.{feed}"), loaded_df)


def test_malformed_recall_files_are_quarantined(spark, awkward_dir, warehouse):
    queries.load_raw_recalls(spark, awkward_dir, warehouse.root, SECOND)
    files = collect_rows(
        read_table(spark, awkward_dir, "recall_files").filter(f"run_date = '{SECOND}'")
    )
    malformed_files = [
        file for file in files if brute_force.parse_json(file["content"], list) is None
    ]
    rejected_df = spark.read.parquet(warehouse.folder("rejected", "recall_files"))
    assert len(malformed_files) == 6
    assert_same_rows(
        rejected_df.select("file_id", "run_date", "content"), malformed_files
    )


def test_rerun_completes_partial_load(spark, awkward_dir, warehouse, monkeypatch):
    recalls, outbreaks = (reader(awkward_dir) for reader in SNAPSHOT_READERS.values())
    initial_report_df = queries.load_raw_tables(
        spark, awkward_dir, warehouse.root, SECOND
    )
    assert [row.rows_before for row in initial_report_df.collect()] == [0, 0]
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(load, "load_outbreak_files", inject_failure)
        queries.load_raw_tables(spark, awkward_dir, warehouse.root)
    assert queries.load_raw_tables(spark, awkward_dir, warehouse.root).collect() == [
        ("recalls", THIRD, 11, len(recalls[THIRD]), len(recalls[THIRD])),
        ("outbreaks", THIRD, 8, len(outbreaks[SECOND]), len(outbreaks[THIRD])),
    ]
    assert_same_rows(spark.table("raw.outbreaks").drop("ingested_at"), outbreaks[THIRD])


def test_loading_missing_snapshot_raises(spark, awkward_dir, warehouse):
    with pytest.raises(MissingSnapshotError, match="2020-01-01"):
        queries.load_raw_tables(spark, awkward_dir, warehouse.root, date(2020, 1, 1))
    assert not warehouse.table("raw", "recalls").exists


@pytest.mark.parametrize("feed", SNAPSHOT_READERS)
def test_empty_feed_does_not_overwrite_raw_table(
    spark, awkward_dir, empty_dir, warehouse, feed
):
    job = getattr(queries, f"load_raw_{feed}")
    loaded_rows = collect_rows(job(spark, awkward_dir, warehouse.root))
    assert_same_rows(job(spark, empty_dir, warehouse.root), loaded_rows)
    assert loaded_rows and warehouse.table("raw", feed).has_applied(THIRD)


def test_nothing_is_loaded_without_files(spark, empty_dir):
    assert queries.load_raw_tables(spark, empty_dir).isEmpty()


def test_models_are_readable_from_catalog_after_rebuild(spark, awkward_dir, warehouse):
    for _ in range(2):
        queries.build_all_models(spark, awkward_dir, warehouse.root)
    assert spark.table("raw.pathogen_mapping").count() == 10
    for name in LAYERS.keys() - {"pathogen_mapping"}:
        assert_same_rows(
            spark.table(f"{LAYERS[name]}.{name}"), run_reference_sql(name, awkward_dir)
        )


def test_model_failure_skips_downstream_models(spark, awkward_dir, warehouse):
    with pytest.raises(BuildError) as exc_info:
        queries.build_all_models(spark, awkward_dir, warehouse.root, strict=True)
    assert exc_info.value.failed == ["stage_recalls", "stage_outbreaks"]
    assert exc_info.value.skipped == ["match_first_recall", *MARTS]
    assert warehouse.table("raw", "pathogen_mapping").exists
    assert not warehouse.table("silver", "match_first_recall").exists


def test_mart_failure_does_not_block_other_marts(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setitem(
        MARTS,
        "mart_lag_by_year",
        MARTS["mart_lag_by_year"]._replace(build=inject_failure),
    )
    with pytest.raises(BuildError, match="Failed: mart_lag_by_year. Skipped: none"):
        queries.build_all_models(spark, awkward_dir, warehouse.root)
    assert [warehouse.table("gold", name).exists for name in MARTS] == [
        True,
        False,
        True,
        True,
    ]


def test_weekly_refresh_returns_year_mart_for_latest_run_date(spark, data_dir):
    expected = run_reference_sql(
        "mart_lag_by_year", data_dir, **expected_weekly_inputs(data_dir)
    )
    assert_same_rows(queries.weekly_refresh(spark, data_dir), expected)


def test_weekly_run_stops_on_failure_and_resumes(
    spark, awkward_dir, warehouse, monkeypatch
):
    table_names = ("recall_pages", "outbreak_files", "pathogen_mapping")
    weekly_run = weekly.WeeklyRun(
        warehouse, FIRST, *(read_table(spark, awkward_dir, n) for n in table_names)
    )
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(weekly, "replace_raw", inject_failure)
        weekly_run.run()
    assert list(weekly_run.row_counts) == ["land"]
    assert not warehouse.table("bronze", "stage_outbreaks").exists

    weekly_run.run(weekly.STAGES[1:])
    raw_tables = expected_weekly_inputs(awkward_dir, FIRST)
    expected_counts = {
        "recalls": len(raw_tables["raw_recalls"]),
        "outbreaks": len(raw_tables["raw_outbreaks"]),
    }
    assert (
        weekly_run.row_counts["land"]
        == weekly_run.row_counts["load"]
        == expected_counts
    )
    for name in MARTS:
        expected = run_reference_sql(name, awkward_dir, **raw_tables)
        assert_same_rows(spark.table(f"gold.{name}"), expected)
        assert weekly_run.row_counts["build"][name] == len(expected)
    expected_report = collect_rows(
        run_reference_sql("quality_report", awkward_dir, **raw_tables)
    )
    assert_same_rows(spark.table("bronze.quality_report"), expected_report)
    assert (
        len(weekly_run.failed_rules)
        == sum(not rule["passed"] for rule in expected_report)
        > 0
    )
    expected = run_reference_sql("lag_by_category", awkward_dir, **raw_tables)
    assert_same_rows(queries.lag_by_category(spark, warehouse.root), expected)


def test_weekly_resume_rejects_unknown_stage_or_missing_snapshot(
    spark, awkward_dir, warehouse
):
    with pytest.raises(ValueError, match="land, load, build, check"):
        queries.weekly_refresh(
            spark, awkward_dir, warehouse.root, first_stage="publish"
        )
    with pytest.raises(MissingSnapshotError):
        queries.weekly_refresh(spark, awkward_dir, warehouse.root, first_stage="load")


def test_weekly_resume_rejects_stale_upstream_tables(spark, awkward_dir, warehouse):
    queries.weekly_refresh(spark, awkward_dir, warehouse.root, FIRST)
    for stage in ("build", "check"):
        with pytest.raises(MissingSnapshotError, match=str(SECOND)):
            queries.weekly_refresh(
                spark, awkward_dir, warehouse.root, SECOND, first_stage=stage
            )
    queries.load_raw_tables(spark, awkward_dir, warehouse.root, SECOND)
    with pytest.raises(StaleModelError, match="older than its raw load"):
        queries.weekly_refresh(
            spark, awkward_dir, warehouse.root, SECOND, first_stage="check"
        )


def test_backfill_processes_snapshots_independently(spark, data_dir):
    recalls, outbreaks = (reader(data_dir) for reader in SNAPSHOT_READERS.values())
    expected = []
    for run_date in recalls.keys() & outbreaks.keys():
        raw_tables = {
            "raw_recalls": recalls[run_date],
            "raw_outbreaks": outbreaks[run_date],
        }
        mart_rows = collect_rows(
            run_reference_sql("mart_lag_by_year", data_dir, **raw_tables)
        )
        expected += [{"run_date": run_date} | row for row in mart_rows]
    assert_same_rows(queries.backfill_year_mart(spark, data_dir), expected)


def test_single_date_backfill_preserves_other_partitions(spark, awkward_dir, warehouse):
    all_rows = collect_rows(
        queries.backfill_year_mart(spark, awkward_dir, warehouse.root)
    )
    rerun_df = queries.backfill_year_mart(spark, awkward_dir, warehouse.root, SECOND)
    history_df = spark.read.parquet(warehouse.folder("gold", "year_mart_history"))
    assert_same_rows(rerun_df, [row for row in all_rows if row["run_date"] == SECOND])
    assert_same_rows(history_df.select(*rerun_df.columns), all_rows)
