"""Tests for parsing and landing recall API pages and outbreak CSV exports."""

import json
from pathlib import Path

import pytest

from lagline import queries
from lagline.jobs.ingest import ExportCounts, land_exports, land_pages
from lagline.schemas import OUTBREAK_HEADERS
from lagline.sinks.dated import MissingSnapshotError
from lagline.sinks.landing import LandingZone
from lagline.sources.outbreak_exports import NULL_TOKENS
from tests import brute_force
from tests.awkward import RUN_DATES
from tests.support import (
    assert_same_rows,
    make_page,
    read_rows,
    collect_rows,
    table,
    write_tables,
)

FIRST, SECOND, THIRD = RUN_DATES


def test_page_ingestion_returns_records_before_stop_page(spark, data_dir):
    expected = brute_force.read_fetched_records(data_dir)
    assert_same_rows(queries.ingest_recall_pages(spark, data_dir), expected)


def test_fetch_completeness(spark, data_dir):
    def get_reported_total(page: dict):
        meta = json.loads(page["body"]).get("meta")
        return meta.get("results", {}).get("total") if isinstance(meta, dict) else None

    expected = []
    for kept_pages, dropped_pages in brute_force.split_fetches_at_stop(data_dir):
        fetched_count = len(brute_force.extract_page_records(kept_pages))
        reported_total = max(
            (n for n in map(get_reported_total, kept_pages) if isinstance(n, int)),
            default=None,
        )
        expected.append(
            {
                "run_date": (kept_pages + dropped_pages)[0]["run_date"],
                "fetch_id": (kept_pages + dropped_pages)[0]["fetch_id"],
                "stop_offset": (
                    dropped_pages[0]["page_offset"] if dropped_pages else None
                ),
                "stop_reason": (
                    brute_force.stop_reason(dropped_pages[0])
                    if dropped_pages
                    else "none"
                ),
                "pages_kept": len(kept_pages),
                "pages_dropped": len(dropped_pages),
                "records_fetched": fetched_count,
                "reported_total": reported_total,
                "is_complete": reported_total is not None
                and fetched_count >= reported_total,
            }
        )
    assert_same_rows(queries.fetch_completeness(spark, data_dir), expected)


def test_export_ingestion_returns_foodborne_records(spark, data_dir):
    snapshots = brute_force.read_outbreak_snapshots(data_dir)
    expected = [
        {"run_date": run_date} | row
        for run_date, rows in snapshots.items()
        for row in rows
    ]
    assert_same_rows(queries.ingest_outbreak_exports(spark, data_dir), expected)


def test_export_counts_reconcile_with_source_records(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "outbreak_files"):
        header, accepted_records, rejected_count = brute_force.parse_export(
            file["content"]
        )
        foodborne_count = sum(
            record["primary_mode"] == "Food" for record in accepted_records
        )
        cells = [cell for record in accepted_records for cell in record.values()]
        expected.append(
            {
                "file_id": file["file_id"],
                "run_date": file["run_date"],
                "records_read": len(accepted_records) + rejected_count,
                "records_rejected": rejected_count,
                "food_records": foodborne_count,
                "other_records": len(accepted_records) - foodborne_count,
                "null_word_cells": sum(cell in NULL_TOKENS for cell in cells),
                "missing_headers": len(set(OUTBREAK_HEADERS) - set(header)),
                "extra_headers": sum(name not in OUTBREAK_HEADERS for name in header),
            }
        )
    assert_same_rows(queries.outbreak_export_counts(spark, data_dir), expected)


def test_landing_preserves_full_recall_payload(spark, warehouse):
    record = {"status": "Ongoing", "event_id": 7, "geo": {"path": ["a\nb", None]}}
    zone = LandingZone(warehouse)
    pages_df = table(spark, "recall_pages", [make_page(FIRST, [record])])
    assert land_pages(zone, pages_df, [FIRST]) == {FIRST: 1}
    files = Path(zone.recalls.path, f"run_date={FIRST}").glob("part-*")
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert [json.loads(line)["record"] for line in lines] == [record]


def test_json_numeric_literals_are_preserved_verbatim(spark, tmp_path):
    json_literals = {
        "event_id": "12345678.0",
        "postal_code": "1.10",
        "city": "12345678901234567890.5",
        "state": "-0",
        "country": "1E+400",
        "code_info": '{"lots":[2.50,"a, 1.0]",-3e0]}',
    }
    json_fields = ", ".join(f'"{name}": {text}' for name, text in json_literals.items())
    record = f'{{{json_fields}, "status": "a: 1.0, b"}}'
    expected = {**json_literals, "status": "a: 1.0, b"}
    json_arrays = enumerate([f"[{record}]", f"[0.5, {record}]"])
    data_dir = write_tables(
        tmp_path,
        recall_files=[
            {"file_id": n, "run_date": FIRST, "content": text}
            for n, text in json_arrays
        ],
        recall_pages=[
            make_page(FIRST, []) | {"body": f'{{"results": [{record}, {record}]}}'}
        ],
    )
    for job in (queries.load_raw_recalls, queries.ingest_recall_pages):
        assert collect_rows(job(spark, data_dir).select(*expected)) == [expected] * 2


def test_rerun_overwrites_only_requested_date_partitions(spark, warehouse):
    zone = LandingZone(warehouse)
    old_pages = [make_page(run_date, [{"status": "old"}]) for run_date in RUN_DATES]
    land_pages(zone, table(spark, "recall_pages", old_pages), RUN_DATES)
    new_pages = [
        make_page(FIRST, [{"status": "new"}]),
        make_page(SECOND, [{"status": "new"}]),
        make_page(THIRD, []),
    ]
    counts = land_pages(zone, table(spark, "recall_pages", new_pages), [SECOND, THIRD])
    landed_rows = zone.read_recalls(RUN_DATES).select("run_date", "status").collect()
    assert counts == {SECOND: 1, THIRD: 0}
    assert sorted(landed_rows) == [(FIRST, "old"), (SECOND, "new")]


def test_records_with_extra_fields_are_quarantined(spark, warehouse):
    content = "Primary Mode,Year\nFood,2011\nWater,2012\nFood,2013,surplus\n"
    files_df = table(
        spark, "outbreak_files", [{"file_id": 9, "run_date": FIRST, "content": content}]
    )
    zone = LandingZone(warehouse)
    assert land_exports(zone, files_df, [FIRST]) == {
        FIRST: ExportCounts(read=3, kept=1, rejected=1)
    }
    rejected_df = zone.rejected_outbreaks.read("file_id bigint, line string", [FIRST])
    assert rejected_df.collect() == [(FIRST, 9, "Food,2013,surplus")]


def test_landed_csv_values_round_trip(spark, warehouse):
    # Synthetic edge cases for CSV writing and parsing.
    settings = ['x""' * 50_000, " a\rb\r\nc\n", "\\", '\\"', '""', "\0", "\ufeff", "\t"]
    quoted_cells = ('"' + text.replace('"', '""') + '"' for text in settings)
    content = "Setting,Primary Mode\r\n" + "".join(
        f"{cell},Food\r\n" for cell in quoted_cells
    )
    files_df = table(
        spark, "outbreak_files", [{"file_id": 1, "run_date": FIRST, "content": content}]
    )
    zone = LandingZone(warehouse)
    land_exports(zone, files_df, [FIRST])
    assert [
        row["setting"] for row in collect_rows(zone.read_outbreaks([FIRST]))
    ] == settings


def test_reading_missing_snapshot_raises(warehouse):
    with pytest.raises(MissingSnapshotError, match=str(FIRST)):
        LandingZone(warehouse).read_outbreaks([FIRST])
