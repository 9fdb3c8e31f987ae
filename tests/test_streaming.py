"""Test that streaming results match batch results regardless of arrival order, batching or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lagline import plain_sql, queries
from lagline.schemas import RECALL_COLUMNS
from tests import awkward, brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    make_outbreak,
    read_rows,
    make_recall,
    collect_rows,
)

FEEDS = ("raw_recalls", "raw_outbreaks", "recall_updates", "recall_files")
STREAMING_QUERIES = [name for name in queries.__all__ if name.startswith("stream_")]


class IncrementalDataDir:
    """A data directory with one subdirectory per table, to which files are added incrementally."""

    def __init__(self, root: Path):
        self.path = str(root)
        self.add(pathogen_mapping=awkward.KEYWORDS, **dict.fromkeys(FEEDS, ()))

    def add(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(name, rows), part_file)


@pytest.fixture
def arrivals(tmp_path) -> IncrementalDataDir:
    return IncrementalDataDir(tmp_path / "data")


def expected_file_summaries(data_dir: str) -> list[dict]:
    summaries = []
    for file in read_rows(data_dir, "recall_files"):
        records = list(
            map(
                brute_force.extract_recall_columns, brute_force.parse_file_records(file)
            )
        )
        food_records = collect_rows(
            run_reference_sql("stage_recalls", data_dir, raw_recalls=records)
        )
        initiation_dates = filter(
            None, (row["recall_initiation_date"] for row in food_records)
        )
        summaries.append(
            {
                "file_id": file["file_id"],
                "run_date": file["run_date"],
                "is_rejected": brute_force.parse_json(file["content"], list) is None,
                "records": len(records),
                "food_records": len(food_records),
                "latest_initiation_date": max(initiation_dates, default=None),
            }
        )
    return summaries


def remove_last_checkpoint_commit(warehouse, query_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(
        warehouse.folder(
            "streams", query_name.removeprefix("stream_"), "checkpoint/commits"
        )
    )
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file).unlink(missing_ok=True)


def test_recall_files_are_loaded_as_they_arrive(spark, data_dir):
    assert_same_rows(
        queries.stream_load_recall_files(spark, data_dir),
        expected_file_summaries(data_dir),
    )


def test_streamed_recall_files_are_partitioned_by_run_date(
    spark, awkward_dir, warehouse
):
    queries.stream_load_recall_files(spark, awkward_dir, warehouse.root)
    for run_date, records in brute_force.read_recall_snapshots(awkward_dir).items():
        partition_dir = warehouse.folder(
            "streams", "load_recall_files", "records", f"run_date={run_date}"
        )
        assert_same_rows(
            spark.read.parquet(partition_dir).select(*RECALL_COLUMNS), records
        )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, arrivals, warehouse, name
):
    run_query = getattr(queries, name)
    rng = random.Random(name)
    shuffled = {
        feed: rng.sample(rows, len(rows))
        for feed, rows in awkward.generate_tables().items()
    }

    def add_batch(batch_index: int) -> None:
        arrivals.add(**{feed: shuffled[feed][batch_index::3] for feed in FEEDS})

    add_batch(0)
    run_query(spark, arrivals.path, warehouse.root)
    remove_last_checkpoint_commit(warehouse, name)
    add_batch(1)
    add_batch(2)
    result_df = run_query(spark, arrivals.path, warehouse.root, files_per_batch=1)
    has_sql = name in plain_sql.list_definitions()
    expected = (
        run_reference_sql(name, awkward_dir)
        if has_sql
        else expected_file_summaries(awkward_dir)
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", ["current_recalls", "class_one_alerts"])
def test_per_recall_state_uses_rocksdb(spark, awkward_dir, warehouse, name):
    getattr(queries, f"stream_{name}")(spark, awkward_dir, warehouse.root)
    checkpoint_dir = Path(warehouse.folder("streams", name, "checkpoint"))
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets/0").read_text()
    assert list(checkpoint_dir.glob("state/0/*/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_batch_writes_only_new_and_corrected_alerts(spark, arrivals, warehouse):
    def run_batch(batch_id: int, *deliveries: tuple[str, int, str]) -> list[tuple]:
        rows = [
            make_recall(
                number,
                "20200101",
                "",
                run_date=awkward.RUN_DATES[run_index],
                classification=classification,
            )
            | {"delivery_id": 10 * batch_id + offset}
            for offset, (number, run_index, classification) in enumerate(deliveries)
        ]
        arrivals.add(recall_updates=rows)
        queries.stream_class_one_alerts(spark, arrivals.path, warehouse.root)
        batch_dir = warehouse.folder(
            "streams", "class_one_alerts", "alerts", f"slot-{batch_id}"
        )
        return sorted(
            spark.read.parquet(batch_dir)
            .select("recall_number", "was_upgraded")
            .collect()
        )

    assert run_batch(0, ("A", 1, "Class I"), ("B", 1, "Class I")) == [
        ("A", False),
        ("B", False),
    ]
    assert run_batch(1, ("A", 2, "Class I"), ("B", 0, "Class II")) == [("B", True)]
    assert run_batch(2, ("A", 2, "Class II"), ("B", 2, "Class I")) == []


def test_stream_reports_missing_input_table(spark, awkward_dir, warehouse):
    queries.load_raw_recalls(spark, awkward_dir, warehouse.root)
    with pytest.raises(FileNotFoundError, match="has no recall_updates.parquet"):
        queries.stream_current_recalls(spark, warehouse.root, warehouse.root)


def test_late_arriving_recall_with_earlier_date_replaces_match(
    spark, arrivals, warehouse
):
    def compute_lags() -> list[int]:
        matches_df = queries.stream_first_recall(spark, arrivals.path, warehouse.root)
        return [row.days_to_recall for row in matches_df.collect()]

    arrivals.add(raw_outbreaks=[make_outbreak("2020", "1", "Alphella")] * 2)
    arrivals.add(raw_recalls=[make_recall("R-1", "20200131", "Alphella")])
    assert compute_lags() == [30, 30]
    arrivals.add(raw_recalls=[make_recall("R-2", "20200106", "Alphella")])
    assert compute_lags() == [5, 5]


def test_late_arriving_recall_clears_overdue_outbreak(spark, arrivals, warehouse):
    def count_overdue() -> int:
        return queries.stream_overdue_outbreaks(
            spark, arrivals.path, warehouse.root
        ).count()

    arrivals.add(raw_outbreaks=[make_outbreak("2021", "1", "Alphella")])
    arrivals.add(raw_recalls=[make_recall("R-1", "20210630", "Undeclared milk")])
    assert count_overdue() == 0
    arrivals.add(raw_recalls=[make_recall("R-2", "20210701", "Undeclared milk")])
    assert count_overdue() == 1
    arrivals.add(raw_recalls=[make_recall("R-3", "20210630", "Alphella")])
    assert count_overdue() == 0


def test_late_arriving_recall_merges_two_waves(spark, arrivals, warehouse):
    def compute_wave_sizes() -> list[int]:
        waves_df = queries.stream_recall_waves(spark, arrivals.path, warehouse.root)
        return [wave.recalls for wave in waves_df.orderBy("wave_start").collect()]

    days = ("20210101", "20210302", "20210402")
    arrivals.add(raw_recalls=[make_recall("R-1", day, "Alphella") for day in days])
    assert compute_wave_sizes() == [1, 1, 1]
    arrivals.add(raw_recalls=[make_recall("R-2", "20210131", "Alphella")])
    assert compute_wave_sizes() == [3, 1]
