"""Tests for outbreak exports too large for a single task, using synthetic records."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from lagline import queries
from lagline.operators import execution
from lagline.sinks.landing import LandingZone
from lagline.sinks.warehouse import Warehouse
from lagline.sources import outbreak_exports
from lagline.sources.tables import read_table
from tests.awkward import KEYWORDS, RUN_DATES
from tests.support import make_page, write_tables

DAYS = RUN_DATES[:2]
PORTION_BYTES = 20_000
SETTING_VALUES = [f"{number:04}\n" + "é" * (number % 100) for number in range(1000)]


def make_export(file_id: int, run_date: date, settings: Sequence[str]) -> dict:
    records = "".join(f'Food,"{setting}"\n' for setting in settings)
    content = f"Primary Mode,Setting\n{records}Water,well\nFood,home,surplus\n"
    return {"file_id": file_id, "run_date": run_date, "content": content}


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(execution, "PORTION_BYTES", PORTION_BYTES)


@pytest.fixture
def exports_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        outbreak_files=[
            make_export(n, run_date, SETTING_VALUES) for n, run_date in enumerate(DAYS)
        ],
        recall_files=[
            {"file_id": n, "run_date": d, "content": "[{}]"} for n, d in enumerate(DAYS)
        ],
        recall_pages=[
            make_page(run_date, [{"status": "Ongoing"}]) for run_date in DAYS
        ],
        pathogen_mapping=KEYWORDS,
    )


def assert_bounded_chunk_sizes(warehouse: Warehouse, run_date: date) -> None:
    files = Path(LandingZone(warehouse).outbreaks.path, f"run_date={run_date}").glob(
        "part-*"
    )
    sizes = [file.stat().st_size for file in files]
    assert (
        max(sizes) < 1.2 * PORTION_BYTES and len(sizes) < 2 * sum(sizes) / PORTION_BYTES
    )


def test_exports_in_single_split_are_parsed_in_chunks(spark, tmp_path):
    files = [make_export(n, DAYS[0], SETTING_VALUES[n::200]) for n in range(200)]
    files = read_table(
        spark, write_tables(tmp_path, outbreak_files=files), "outbreak_files"
    )
    foodborne_df = outbreak_exports.materialize_exports(files).filter("kind = 'food'")
    rows_per_file = dict(
        foodborne_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )
    assert (
        sum(rows_per_file.values()) == len(SETTING_VALUES)
        and max(rows_per_file.values()) < len(SETTING_VALUES) / 4
    )


def test_parsed_exports_are_not_cached(spark, exports_dir, monkeypatch):
    persist_calls = []
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda df: persist_calls.append(df.columns)
    )
    assert queries.load_raw_outbreaks(spark, exports_dir).count() == len(SETTING_VALUES)
    assert not persist_calls


def test_load_raw_outbreaks_limits_landed_file_size(spark, exports_dir, warehouse):
    loaded_df = queries.load_raw_outbreaks(spark, exports_dir, warehouse.root)
    assert sorted(row.setting for row in loaded_df.collect()) == SETTING_VALUES
    assert_bounded_chunk_sizes(warehouse, DAYS[-1])


def test_weekly_refresh_limits_landed_file_size(spark, exports_dir, warehouse):
    queries.weekly_refresh(spark, exports_dir, warehouse.root)
    assert (
        sorted(row.setting for row in spark.table("raw.outbreaks").collect())
        == SETTING_VALUES
    )
    assert_bounded_chunk_sizes(warehouse, DAYS[-1])


def test_load_raw_tables_limits_landed_file_size_and_counts_source_files(
    spark, exports_dir, warehouse
):
    for run_date, rows_before in zip(DAYS, (0, len(SETTING_VALUES))):
        report = queries.load_raw_tables(
            spark, exports_dir, warehouse.root, run_date
        ).collect()
        assert report[1] == ("outbreaks", run_date, 1, rows_before, len(SETTING_VALUES))
        assert_bounded_chunk_sizes(warehouse, run_date)


def test_ingestion_limits_landed_file_size_for_every_run_date(
    spark, exports_dir, warehouse
):
    landed_df = queries.ingest_outbreak_exports(spark, exports_dir, warehouse.root)
    expected = [(run_date, setting) for run_date in DAYS for setting in SETTING_VALUES]
    assert sorted(landed_df.select("run_date", "setting").collect()) == expected
    rejected_df = LandingZone(warehouse).rejected_outbreaks.read(
        "file_id bigint, line string", DAYS
    )
    assert sorted(rejected_df.collect()) == [
        (d, n, "Food,home,surplus") for n, d in enumerate(DAYS)
    ]
    for run_date in DAYS:
        assert_bounded_chunk_sizes(warehouse, run_date)


def test_ingestion_limits_landed_file_size_for_run_date_with_large_records(
    spark, tmp_path, warehouse
):
    short_values = ["home"] * 3000
    long_values = [f"{number:04}" + "x" * 1000 for number in range(200)]
    files = [
        make_export(0, DAYS[0], short_values),
        make_export(1, DAYS[1], long_values),
    ]
    data_dir = write_tables(tmp_path / "data", outbreak_files=files)
    landed_df = queries.ingest_outbreak_exports(spark, data_dir, warehouse.root)
    expected = [
        (run_date, text)
        for run_date, texts in zip(DAYS, (short_values, long_values))
        for text in texts
    ]
    assert sorted(landed_df.select("run_date", "setting").collect()) == expected
    assert_bounded_chunk_sizes(warehouse, DAYS[1])
