"""End-to-end CLI tests, from date-partitioned files to a report, as a scheduler would run it."""

import csv
import json

import pytest

from lagline import queries
from lagline.cli import COMMANDS, RULES_FAILED, build_parser, main

# Synthetic test records.
RECALL = {
    "product_type": "Food",
    "recall_number": "R-1",
    "recall_initiation_date": "20200311",
    "reason_for_recall": "May contain Listeria",
}
EXPORT = (
    "Year,Month,Primary Mode,Etiology\n2020,3,Food,Listeria\n2020,3,Water,Listeria\n"
)


@pytest.fixture
def lake(tmp_path) -> str:
    files = {
        "recalls/2026/01/04/all.json": json.dumps([RECALL], indent=2),
        "outbreaks/2026/01/04/all.csv": EXPORT,
        "pages/2026-01-04/food/0.json": json.dumps({"results": [RECALL]}),
        "map.csv": "pathogen_keyword,fda_keyword,pathogen_category\nListeria,listeria,Rods\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    return str(tmp_path)


def test_import_load_build_and_report(spark, lake, tmp_path):
    data_dir = f"{lake}/data"
    source_args = [
        "--recall-files",
        f"{lake}/recalls",
        "--outbreak-files",
        f"{lake}/outbreaks",
    ]
    for _ in range(2):
        assert main(["import_files", data_dir, *source_args]) == 0
    assert (
        main(
            [
                "load_raw_tables",
                data_dir,
                "--warehouse-dir",
                data_dir,
                "--run-date",
                "2026-01-04",
            ]
        )
        == 0
    )
    assert (
        main(["build_all_models", data_dir, "--warehouse-dir", data_dir, "--strict"])
        == 0
    )
    assert spark.table("gold.mart_lag_by_year").first()[:3] == (2020, 1, 10.0)

    assert (
        main(
            ["lag_by_category", data_dir, "--output", f"{lake}/out", "--format", "csv"]
        )
        == 0
    )
    with next(tmp_path.glob("out/*.csv")).open() as output_file:
        assert list(csv.reader(output_file))[1] == ["Bacterial", "1", "10.0", "1.0"]


def test_weekly_refresh_uses_saved_pages_and_custom_keyword_map(spark, lake):
    data_dir = f"{lake}/data"
    source_args = [
        "--recall-pages",
        f"{lake}/pages",
        "--outbreak-files",
        f"{lake}/outbreaks",
    ]
    main(["import_files", data_dir, *source_args, "--keyword-map", f"{lake}/map.csv"])
    main(["weekly_refresh", data_dir, "--warehouse-dir", data_dir])
    assert spark.table("gold.mart_lag_by_pathogen").first()[:4] == (
        "Rods",
        "Listeria",
        1,
        10.0,
    )


def test_job_that_writes_tables_requires_warehouse_dir(capsys):
    with pytest.raises(SystemExit):
        main(["weekly_refresh", "data"])
    assert "--warehouse-dir" in capsys.readouterr().err


def test_file_outside_date_partition_is_rejected(spark, lake):
    with pytest.raises(Exception, match="map.csv lies in no dated folder"):
        main(["import_files", f"{lake}/data", "--outbreak-files", f"{lake}/map.csv"])


def test_failed_quality_rules_set_exit_code(spark, awkward_dir, empty_dir, capsys):
    assert main(["quality_report", awkward_dir]) == RULES_FAILED
    assert "accepted_values" in capsys.readouterr().out
    assert main(["quality_report", empty_dir]) == 0


def test_every_query_is_a_command_with_typed_options():
    parser = build_parser()
    assert set(queries.__all__) < set(COMMANDS)
    assert all(name in parser.format_help() for name in COMMANDS)
    options = parser.parse_args(
        ["match_horizon_sensitivity", "data", "--horizons", "7", "14"]
    )
    assert options.horizons == [7, 14]
