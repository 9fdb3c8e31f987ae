"""Test stable outbreak IDs against a sequential reference implementation on synthetic snapshots."""

import random
from collections import Counter
from datetime import timedelta
from itertools import count

import pytest

from lagline import queries
from lagline.changes import outbreak_ids
from lagline.sinks.dated import DatePartitionedStore
from tests import brute_force
from tests.awkward import RUN_DATES
from tests.brute_force import group_rows
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    write_tables,
)


def reference_outbreak_ids(data_dir: str) -> list[dict]:
    id_sequence, previous_rows, ids, result = count(1), [], {}, []
    for run_date, records in sorted(
        brute_force.read_outbreak_snapshots(data_dir).items()
    ):
        staged = run_reference_sql("stage_outbreaks", data_dir, raw_outbreaks=records)
        rows, previous_ids, ids = collect_rows(staged.sort_by("outbreak_id")), ids, {}
        match_columns = {
            "unchanged": staged.column_names[1:],
            "revised": ["outbreak_year", "outbreak_month", "state", "pathogen_raw"],
        }
        for change, columns in match_columns.items():
            candidates = group_rows(
                (row for row in previous_rows if row["outbreak_id"] in previous_ids),
                *columns,
            )
            unmatched = group_rows(
                (row for row in rows if row["outbreak_id"] not in ids), *columns
            )
            for key, unmatched_rows in unmatched.items():
                for row, previous_row in zip(unmatched_rows, candidates[key]):
                    ids[row["outbreak_id"]] = previous_ids.pop(
                        previous_row["outbreak_id"]
                    ) | {"change": change}
        for outbreak_id in sorted({row["outbreak_id"] for row in rows} - ids.keys()):
            ids[outbreak_id] = {
                "stable_id": next(id_sequence),
                "first_run_date": run_date,
                "change": "new",
            }
        result += [
            {"run_date": run_date, "outbreak_id": outbreak_id} | fields
            for outbreak_id, fields in ids.items()
        ]
        previous_rows = rows
    return result


def test_ids_are_stable_across_snapshots(spark, data_dir):
    assert_same_rows(
        queries.carry_outbreak_ids(spark, data_dir), reference_outbreak_ids(data_dir)
    )


def test_incremental_runs_append_ids_and_reject_late_snapshots(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(outbreak_ids, "_IDS_PER_STRETCH", 4)
    rng, files = random.Random(1), []
    for week, num_reports in enumerate([40, 30, 0, 10]):
        reports = (
            f"Food,2020,{rng.choice('AB')},{rng.randrange(3)}"
            for _ in range(num_reports)
        )
        content = "\n".join(["Primary Mode,Year,Etiology,Deaths", *reports])
        run_date = RUN_DATES[0] + timedelta(weeks=week)
        files.append({"file_id": week, "run_date": run_date, "content": content})

    for weeks in (2, 4, 4):
        data_dir = write_tables(tmp_path / str(weeks), outbreak_files=files[:weeks])
        ids_df = queries.carry_outbreak_ids(spark, data_dir, warehouse.root)
        assert_same_rows(ids_df, reference_outbreak_ids(data_dir))
    late_file = files[0] | {"run_date": RUN_DATES[0] + timedelta(1)}
    data_dir = write_tables(tmp_path, outbreak_files=[late_file])
    with pytest.raises(ValueError, match="came after ids were issued"):
        queries.carry_outbreak_ids(spark, data_dir, warehouse.root)


def make_weekly_exports(*snapshots: list[str]) -> list[dict]:
    """Build one weekly CSV export per snapshot from 'year,month,state,etiology,deaths' rows."""
    header = "Primary Mode,Year,Month,State,Etiology,Deaths"
    return [
        {
            "file_id": week,
            "run_date": RUN_DATES[0] + timedelta(weeks=week),
            "content": "\n".join([header, *(f"Food,{report}" for report in reports)]),
        }
        for week, reports in enumerate(snapshots)
    ]


def test_matches_nulls_and_duplicates_without_reusing_retired_ids(
    spark, tmp_path, warehouse
):
    sparse_row = "2020,,,A,"
    full_row = "2020,3,Ohio,A,1"
    files = make_weekly_exports(
        [],
        [
            sparse_row,
            sparse_row,
            sparse_row,
            full_row,
            "soon,x,,B,",
            "2020,3,Ohio,,1",
            ",3,Ohio,A,1",
        ],
        [sparse_row, "2020,NA,,A,2", "2020.0,03,Ohio,A,1.0"],
        [sparse_row, sparse_row, sparse_row, full_row, "soon,x,,B,"],
    )
    queries.carry_outbreak_ids(
        spark,
        write_tables(tmp_path / "earlier", outbreak_files=files[:3]),
        warehouse.root,
    )
    data_dir = write_tables(tmp_path / "all", outbreak_files=files)
    for root in (warehouse.root, None):
        assert_same_rows(
            queries.carry_outbreak_ids(spark, data_dir, root),
            reference_outbreak_ids(data_dir),
        )


def test_id_partitions_are_read_only_for_next_snapshot_and_result(
    spark, tmp_path, monkeypatch
):
    files = make_weekly_exports(*[["2020,3,Ohio,A,1"]] * 3)
    read_counts = Counter()
    original_read = DatePartitionedStore.read

    def spy_read(store, schema, dates):
        read_counts.update(dates)
        return original_read(store, schema, dates)

    monkeypatch.setattr(DatePartitionedStore, "read", spy_read)
    queries.carry_outbreak_ids(spark, write_tables(tmp_path, outbreak_files=files))
    assert [read_counts[file["run_date"]] for file in files] == [2, 2, 1]


@pytest.mark.parametrize(("weeks", "most_scans"), [(1, 2), (2, 11)])
def test_id_matching_stays_within_file_scan_limit(
    spark, tmp_path, monkeypatch, capsys, weeks, most_scans
):
    original_materialize = outbreak_ids.materialize
    monkeypatch.setattr(
        outbreak_ids, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    files = make_weekly_exports(*[["2020,3,Ohio,A,1"]] * weeks)
    queries.carry_outbreak_ids(spark, write_tables(tmp_path, outbreak_files=files))
    assert 0 < capsys.readouterr().out.count("FileScan") <= most_scans
