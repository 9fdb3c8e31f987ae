"""Test snapshot diffs, upserts and incremental refreshes against a full recomputation."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest

from lagline import queries
from lagline.changes.deliveries import merge_deliveries
from lagline.changes.year_mart import YearMartRefresh
from lagline.schemas import OUTBREAK_COLUMNS, RECALL_COLUMNS
from lagline.sinks.tables import UpsertTable
from lagline.sources.tables import read_table
from tests import brute_force
from tests.awkward import KEYWORDS, RUN_DATES
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    run_reference_sql,
    make_outbreak,
    make_recall,
    collect_rows,
    write_tables,
)


def reference_rows_after_deliveries(name: str, data_dir: str) -> list[dict]:
    merged = collect_rows(run_reference_sql("upsert_recalls", data_dir))
    return collect_rows(run_reference_sql(name, data_dir, raw_recalls=merged))


def restated_year_mart(data_dir: str) -> list[dict]:
    baseline = {
        r["outbreak_year"]: r
        for r in collect_rows(run_reference_sql("mart_lag_by_year", data_dir))
    }
    rows = reference_rows_after_deliveries("mart_lag_by_year", data_dir)
    for row in rows:
        previous = baseline.get(row["outbreak_year"], {})
        row["previous_matched_outbreaks"] = previous.get("matched_outbreaks")
        row["previous_avg_days"] = previous.get("avg_days_to_recall")
    return rows


def test_recall_snapshot_diff(spark, data_dir):
    snapshots = brute_force.read_recall_snapshots(data_dir)
    expected = []
    for previous_date, run_date in pairwise(sorted(snapshots)):
        old, new = (
            brute_force.group_rows(snapshots[d], "recall_number")
            for d in (previous_date, run_date)
        )
        for key in (old.keys() | new.keys()) - {("",), (None,)}:
            changed_columns = [
                name
                for name in sorted(RECALL_COLUMNS)
                if {row[name] for row in old[key]} != {row[name] for row in new[key]}
            ]
            change_type = (
                "added" if not old[key] else "changed" if new[key] else "removed"
            )
            columns_csv = (
                ",".join(changed_columns) if change_type == "changed" else None
            )
            if changed_columns:
                expected.append(
                    {
                        "run_date": run_date,
                        "recall_number": key[0],
                        "previous_run_date": previous_date,
                    }
                    | {"change": change_type, "changed_columns": columns_csv}
                )
    assert_same_rows(queries.recall_snapshot_diff(spark, data_dir), expected)


def test_outbreak_snapshot_diff(spark, data_dir):
    counts = {
        run_date: Counter(tuple(row.values()) for row in rows)
        for run_date, rows in brute_force.read_outbreak_snapshots(data_dir).items()
    }
    expected = [
        {
            "run_date": run_date,
            "previous_run_date": previous_date,
            **dict(zip(OUTBREAK_COLUMNS, record)),
        }
        | {
            "copies_before": counts[previous_date][record],
            "copies_after": counts[run_date][record],
        }
        for previous_date, run_date in pairwise(sorted(counts))
        for record in counts[previous_date] | counts[run_date]
        if counts[previous_date][record] != counts[run_date][record]
    ]
    assert_same_rows(queries.outbreak_snapshot_diff(spark, data_dir), expected)


def test_snapshot_volumes(spark, data_dir):
    readers = {
        "outbreaks": brute_force.read_outbreak_snapshots,
        "recalls": brute_force.read_recall_snapshots,
    }
    expected = []
    for feed, read_snapshots in readers.items():
        previous_count = None
        for run_date, rows in sorted(read_snapshots(data_dir).items()):
            expected.append(
                (
                    feed,
                    run_date,
                    len(rows),
                    previous_count,
                    len(rows) < 0.99 * (previous_count or 0),
                )
            )
            previous_count = len(rows)
    volumes = queries.snapshot_volumes(spark, data_dir).drop(
        "files", "files_without_records"
    )
    assert sorted(volumes.collect()) == expected


def test_merge_handles_late_and_duplicate_deliveries_across_batches(
    spark, awkward_dir, warehouse
):
    raw_df, updates_df = (
        read_table(spark, awkward_dir, n) for n in ("raw_recalls", "recall_updates")
    )
    for batch_filter in (
        "run_date >= '2026-01-01'",
        "delivery_id % 2 = 1",
        "run_date < '2026-01-01'",
    ):
        merged_df = merge_deliveries(warehouse, raw_df, updates_df.filter(batch_filter))
    assert_same_rows(
        merged_df.drop("delivery_id"), run_reference_sql("upsert_recalls", awkward_dir)
    )
    missing_key_df = updates_df.filter("coalesce(recall_number, '') = ''")
    assert_same_rows(spark.table("raw.rejected_deliveries"), missing_key_df)


def test_match_refresh_equals_full_rebuild(spark, data_dir, warehouse):
    rebuilt = reference_rows_after_deliveries("match_first_recall", data_dir)
    old = {
        r["outbreak_id"]: r
        for r in collect_rows(run_reference_sql("match_first_recall", data_dir))
    }
    new = {r["outbreak_id"]: r for r in rebuilt}
    tracked_columns = ("recall_number", "classification", "days_to_recall")
    expected = []
    for outbreak_id in old.keys() | new.keys():
        before, after = old.get(outbreak_id, {}), new.get(outbreak_id, {})
        row = {"outbreak_id": outbreak_id}
        row["change"] = "gained" if not before else "changed" if after else "lost"
        for name in tracked_columns:
            row |= {f"old_{name}": before.get(name), f"new_{name}": after.get(name)}
        if any(before.get(name) != after.get(name) for name in tracked_columns):
            expected.append(row)
    assert_same_rows(queries.refresh_matches(spark, data_dir, warehouse.root), expected)
    table_path = warehouse.folder("silver", "refreshed_matches", "matches")
    assert_same_rows(UpsertTable(spark, table_path, ["outbreak_id"]).read(), rebuilt)


def test_match_refresh_is_idempotent(spark, awkward_dir, warehouse):
    assert not queries.refresh_matches(spark, awkward_dir, warehouse.root).isEmpty()
    assert queries.refresh_matches(spark, awkward_dir, warehouse.root).isEmpty()


def test_year_mart_refresh_equals_full_rebuild(spark, data_dir):
    assert_same_rows(
        queries.refresh_year_mart(spark, data_dir), restated_year_mart(data_dir)
    )


def test_year_mart_resumes_after_last_committed_batch(
    spark, awkward_dir, warehouse, monkeypatch
):
    original_apply = YearMartRefresh.apply
    batch_sizes = []

    def fail_on_second_batch(refresh, batch, mark):
        batch_sizes.append(batch.count())
        if len(batch_sizes) == 2:
            raise InjectedFailure
        original_apply(refresh, batch, mark)

    monkeypatch.setattr(YearMartRefresh, "apply", fail_on_second_batch)
    with pytest.raises(InjectedFailure):
        queries.refresh_year_mart(spark, awkward_dir, warehouse.root, batches=3)
    resumed_df = queries.refresh_year_mart(
        spark, awkward_dir, warehouse.root, batches=1
    )
    assert_same_rows(resumed_df, restated_year_mart(awkward_dir))
    assert (
        batch_sizes[0] + batch_sizes[2]
        == read_table(spark, awkward_dir, "recall_updates").count()
    )


@pytest.mark.parametrize("days_earlier", [0, 3])
def test_year_mart_includes_late_arriving_delivery(
    spark, tmp_path, warehouse, days_earlier
):
    def refresh_mean_lag(*deliveries: dict) -> float:
        data_dir = write_tables(
            tmp_path / str(len(deliveries)),
            pathogen_mapping=KEYWORDS,
            raw_outbreaks=[make_outbreak("2020", "1", "Alphella")],
            recall_updates=[row | {"run_date": RUN_DATES[0]} for row in deliveries],
        )
        return (
            queries.refresh_year_mart(spark, data_dir, warehouse.root)
            .first()
            .avg_days_to_recall
        )

    first = make_recall("R-1", "20200121", "Alphella", delivery_id=7)
    ingested_at = first["ingested_at"] - timedelta(days_earlier)
    late = make_recall(
        "R-2", "20200106", "Alphella", delivery_id=2, ingested_at=ingested_at
    )
    assert (refresh_mean_lag(first), refresh_mean_lag(first, late)) == (20, 5)
