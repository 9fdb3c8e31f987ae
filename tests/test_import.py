"""Test file imports. All records, including malformed ones, are synthetic."""

import csv
import io
import json
import os
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lagline import queries
from lagline.jobs import import_files as importing
from lagline.jobs.import_files import import_files
from lagline.sinks.warehouse import Warehouse
from lagline.sources import large_files
from lagline.sources.large_files import read_csv_files, read_json_arrays
from lagline.sources.tables import read_table
from tests import awkward
from tests.brute_force import group_rows, parse_json
from tests.support import (
    InjectedFailure,
    make_arrow_table,
    inject_failure,
    collect_rows,
    override_spark_conf,
    write_tables,
)

# Use small input splits so that files of a few kilobytes are read by multiple tasks.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.minPartitionNum": "1",
}


def random_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices('{}[]",\\\r\n aé😀', k=rng.randrange(8)))


def read_parts_by_file(
    spark, reader, input_dir: Path, contents: list[str]
) -> list[list[str]]:
    paths = [input_dir / f"{index:02} [x].txt" for index in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content.encode())
    with override_spark_conf(spark, SMALL_SPLIT_SETTINGS):
        parts = collect_rows(
            reader(spark, [*map(str, paths)], pieces_per_block=5).orderBy(
                "file", "part"
            )
        )
    return [
        [part["content"] for part in file_parts]
        for file_parts in group_rows(parts, "file").values()
    ]


def test_large_json_array_is_split_on_element_boundaries(spark, tmp_path):
    rng = random.Random(1)
    factories = (
        lambda v: {v: v},
        lambda v: {"a": {"b": [{}, v]}, "c": v},
        lambda v: [{v: 1}],
        str,
    )
    elements = [rng.choice(factories)(random_edge_case_text(rng)) for _ in range(150)]
    compact = json.dumps(elements)
    indented = json.dumps(elements, indent=2, ensure_ascii=False)
    valid = [compact, f"\ufeff{indented}\n"]
    invalid = [
        compact[:-1],
        compact[: compact.rindex("}") + 1],
        compact[:999],
        compact * 2,
    ]
    invalid += [
        f"{compact}}}",
        f"\ufeff{compact}}}",
        '{"a": {}, "b": {}}',
        "[{} {}]",
        "[{},]",
        "}",
    ]
    files = read_parts_by_file(
        spark, read_json_arrays, tmp_path, [*valid, *invalid, "[]"]
    )
    arrays = [[parse_json(part, list) for part in parts] for parts in files]
    for parts in arrays[:2]:
        assert (
            len(parts) > 10
            and [e for part in parts for e in part if e is not None] == elements
        )
    assert [None in parts for parts in arrays[2:]] == [True] * len(invalid) + [False]


def test_large_csv_is_split_on_record_boundaries(spark, tmp_path):
    rng = random.Random(2)
    buffer = io.StringIO()
    header = ["A", "B\nb"]
    records = [
        [random_edge_case_text(rng), random_edge_case_text(rng)] for _ in range(300)
    ]
    csv.writer(buffer).writerows([header, *records])
    (parts,) = read_parts_by_file(
        spark, read_csv_files, tmp_path, ["\n" * 12 + buffer.getvalue()]
    )
    tables = [
        [*filter(None, csv.reader(io.StringIO(part, newline="")))] for part in parts
    ]
    assert len(tables) > 10 and all(rows[0] == header for rows in tables if rows)
    assert [record for rows in tables for record in rows[1:]] == records


@pytest.mark.parametrize("read", [read_json_arrays, read_csv_files])
def test_quotes_and_brackets_are_counted_with_octet_length(
    spark, tmp_path, monkeypatch, capsys, read
):
    original_materialize = large_files.materialize

    def explain_and_materialize(df, **options):
        df.explain("formatted")
        return original_materialize(df, **options)

    monkeypatch.setattr(large_files, "materialize", explain_and_materialize)
    (parts,) = read_parts_by_file(spark, read, tmp_path, ['[{"é😀": null}, {}]\n'])
    assert parts[0].startswith('[{"é😀": null}')
    plans = capsys.readouterr().out
    assert "octet_length(replace(" in plans and "translate(" not in plans


def test_non_utf8_csv_is_split_on_record_boundaries(spark, tmp_path):
    path = tmp_path / "latin.csv"
    path.write_bytes(("A,B\n" + '"jalapeños\nraw",x\n' * 100).encode("latin-1"))
    parts = read_csv_files(spark, [str(path)], pieces_per_block=5).collect()
    records = [
        row for part in parts for row in [*csv.reader(io.StringIO(part.content))][1:]
    ]
    assert len(parts) > 10 and records == [["jalape\ufffdos\nraw", "x"]] * 100


@pytest.fixture
def landed(tmp_path) -> Path:
    file = tmp_path / "lake" / "2026-01-04" / "all.json"
    file.parent.mkdir(parents=True)
    return file


def make_snapshot_json(*statuses: str | None) -> str:
    return json.dumps([{"status": status} for status in statuses], indent=1)


def test_import_handles_malformed_repaired_updated_and_unchanged_file(
    spark, landed, tmp_path
):
    data_dir = str(tmp_path / "data")
    landing_dir = str(tmp_path / "lake")

    def run_import(content: str | None = None) -> list[tuple]:
        if content:
            landed.write_text(content)
        return [
            row[2:]
            for row in queries.import_landed_snapshots(
                spark, data_dir, landing_dir
            ).collect()
        ]

    assert run_import(make_snapshot_json("a", "b")[:-5]) == []
    assert spark.table("raw.imported_recall_files").first().is_rejected
    assert run_import(make_snapshot_json("a", "b")) == [(0, 2, 2, 0, 2)]
    assert run_import(make_snapshot_json("b", "cc", "cc")) == [(2, 3, 2, 1, 5)]

    # Keep the same size and mtime, so only rereading the file could detect the new content.
    original_stat = landed.stat()
    landed.write_text(make_snapshot_json("x", "yy", "zz"))
    os.utime(landed, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_import() == [(3, 3, 0, 0, 5)]
    loaded_rows = queries.load_raw_recalls(spark, data_dir).collect()
    assert sorted(row.status for row in loaded_rows) == ["b", "cc", "cc"]
    streamed_counts = (
        queries.stream_load_recall_files(spark, data_dir)
        .groupBy("run_date")
        .sum("records")
    )
    assert streamed_counts.collect() == [(date(2026, 1, 4), 3)]


def write_landing_files(landing_dir: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(content)
    return str(landing_dir)


def test_only_modified_snapshots_are_reparsed(spark, tmp_path, monkeypatch):
    data_dir, (unchanged_date, modified_date) = (
        str(tmp_path / "data"),
        awkward.RUN_DATES[:2],
    )
    landing_dir = write_landing_files(
        tmp_path / "lake",
        {
            f"{day}/all.json": make_snapshot_json("a")
            for day in (unchanged_date, modified_date)
        },
    )
    import_files(spark, data_dir, landing_dir)
    write_landing_files(
        tmp_path / "lake", {f"{modified_date}/all.json": make_snapshot_json("a", "bb")}
    )
    parse_counts = Counter()
    original_parse_files = importing.parse_files

    def spy_parse_files(files):
        parse_counts.update(
            file.run_date for file in files.select("run_date").distinct().collect()
        )
        return original_parse_files(files)

    monkeypatch.setattr(importing, "parse_files", spy_parse_files)
    report = queries.import_landed_snapshots(spark, data_dir, landing_dir).drop("feed")
    assert sorted(report.collect()) == [
        (unchanged_date, 1, 1, 0, 0, 1),
        (modified_date, 1, 2, 1, 0, 3),
    ]
    assert parse_counts == {unchanged_date: 1, modified_date: 2}


def test_changes_are_aggregated_to_one_row_per_snapshot(
    spark, landed, tmp_path, monkeypatch
):
    results = []
    original_count_changes = importing.count_changes

    def spy_count_changes(*args, **kwargs):
        results.append(original_count_changes(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(importing, "count_changes", spy_count_changes)
    landed.write_text(make_snapshot_json("a", "bb", "bb", "ccc"))
    report = queries.import_landed_snapshots(
        spark, str(tmp_path / "data"), str(tmp_path / "lake")
    )
    assert report.first().text_length == 8 and [df.count() for df in results] == [1]


def test_null_duplicate_and_missing_records_are_counted(spark, tmp_path):
    data_dir, (first, second, third) = str(tmp_path / "data"), awkward.RUN_DATES[:3]
    header = "Primary Mode,State\n"
    recall_files = {
        f"{first}/all.json": make_snapshot_json(None, None, "", "é😀"),
        f"{second}/all.json": "[]",
        f"{third}/east.json": make_snapshot_json("a", "a", None),
        f"{third}/west.json": make_snapshot_json("a"),
    }
    outbreak_files = {
        f"{day}/all.csv": f"{header}Food,\nFood,NA\nWater,x\n" for day in (first, third)
    }
    landing_dirs = write_landing_files(
        tmp_path / "recalls", recall_files
    ), write_landing_files(tmp_path / "outbreaks", outbreak_files)
    initial_report = queries.import_landed_snapshots(spark, data_dir, *landing_dirs)
    write_landing_files(
        tmp_path / "recalls",
        {f"{third}/east.json": make_snapshot_json("a", ""), f"{second}/all.json": "["},
    )
    write_landing_files(tmp_path / "outbreaks", {f"{first}/all.csv": header})

    assert sorted(
        queries.import_landed_snapshots(spark, data_dir, *landing_dirs).collect()
    ) == [
        ("outbreaks", first, 2, 0, 0, 2, 0),
        ("outbreaks", third, 2, 2, 0, 0, 8),
        ("recalls", first, 4, 4, 0, 0, 2),
        ("recalls", second, 0, 0, 0, 0, 0),
        ("recalls", third, 4, 3, 1, 2, 2),
    ]
    assert [row.records_added for row in sorted(initial_report.collect())] == [
        2,
        2,
        4,
        0,
        4,
    ]


def test_stored_files_without_date_or_content_are_reported(spark, tmp_path):
    run_date = awkward.RUN_DATES[0]
    files = [
        {"file_id": 1, "content": make_snapshot_json("abc")},
        {"file_id": 1, "run_date": run_date},
    ]
    report = queries.import_landed_snapshots(
        spark, write_tables(tmp_path, recall_files=files)
    )
    assert {*report.drop("feed").collect()} == {
        (None, 0, 0, 0, 0, 3),
        (run_date, 0, 0, 0, 0, 0),
    }


def test_large_file_import_limits_rows_per_parquet_file(spark, landed, tmp_path):
    data_dir = tmp_path / "data"
    landing_dir = str(tmp_path / "lake")
    landed.write_text(make_snapshot_json(*map(str, range(80_000))))
    with override_spark_conf(spark, {"spark.sql.files.minPartitionNum": "1"}):
        import_files(spark, str(data_dir), landing_dir)
    files = (data_dir / "recall_files.parquet").rglob("part-*")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert max(row_counts) <= 128 < sum(row_counts)
    loaded_rows = collect_rows(
        queries.load_raw_recalls(spark, str(data_dir)).select("status")
    )
    assert sorted(int(row["status"]) for row in loaded_rows) == [*range(80_000)]


def test_retrying_failed_import_creates_no_duplicates(
    spark, landed, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    landing_dir = str(tmp_path / "lake")
    landed.write_text(make_snapshot_json("a", "b"))
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Warehouse, "write", inject_failure)
        import_files(spark, data_dir, landing_dir)
    import_files(spark, data_dir, landing_dir)
    assert queries.load_raw_recalls(spark, data_dir).count() == 2


def test_imported_keyword_map_takes_precedence_over_parquet_file(spark, tmp_path):
    existing_map = make_arrow_table("pathogen_mapping", awkward.KEYWORDS)
    pq.write_table(existing_map, tmp_path / "pathogen_mapping.parquet")
    (tmp_path / "map.csv").write_text(
        "pathogen_keyword,fda_keyword,pathogen_category\nA,b,C\n"
    )
    import_files(spark, str(tmp_path), keyword_map=str(tmp_path / "map.csv"))
    assert read_table(spark, str(tmp_path), "pathogen_mapping").collect() == [
        ("A", "b", "C")
    ]
