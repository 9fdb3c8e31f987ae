"""Helpers for building small input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lagline import plain_sql
from lagline.schemas import INPUT_SCHEMAS, MAPPING_COLUMNS

LOADED_AT = datetime(2026, 1, 4, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def inject_failure(*_):
    raise InjectedFailure


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values. On exit they are unset, not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    fields = (field.split() for field in INPUT_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column.strip("`"), _ARROW_TYPES[dtype]) for column, dtype in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_recall(
    number: str | None, initiation_date: str | None, reason: str | None, **columns
) -> dict:
    """Build a raw food recall record."""
    required = {
        "recall_number": number,
        "recall_initiation_date": initiation_date,
        "reason_for_recall": reason,
    }
    return {"product_type": "Food", "ingested_at": LOADED_AT, **required, **columns}


def make_outbreak(
    year: str | None, month: str | None, etiology: str | None, **columns
) -> dict:
    """Build a raw foodborne outbreak record."""
    required = {"year": year, "month": month, "etiology": etiology}
    return {"primary_mode": "Food", "ingested_at": LOADED_AT, **required, **columns}


def make_page(run_date: date, records: list) -> dict:
    """Build the API response row for a run with one single-page fetch."""
    page_key = {
        "fetch_id": run_date.toordinal(),
        "page_offset": 0,
        "run_date": run_date,
    }
    body = json.dumps({"results": records})
    return page_key | {"fetched_at": LOADED_AT, "status_code": 200, "body": body}


def make_keyword_rows(*rows: tuple[str, str, str]) -> list[dict]:
    return [dict(zip(MAPPING_COLUMNS, row)) for row in rows]


def connect_duckdb(data_dir: str, **overrides: list[dict]) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with a view per input table. `overrides` replaces rows by table name."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        if name in overrides:
            connection.register(name, make_arrow_table(name, overrides[name]))
        else:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str, **overrides: list[dict]) -> pa.Table:
    return (
        connect_duckdb(data_dir, **overrides)
        .sql(plain_sql.build_statement(name))
        .to_arrow_table()
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def assert_same_rows(actual, expected) -> None:
    """Assert equal rows and columns, ignoring row order and comparing floats with a tolerance."""

    def sort_rows(result) -> list[dict]:
        def sort_key(row: dict):
            non_floats = [
                value for value in row.values() if not isinstance(value, float)
            ]
            return repr(non_floats), [
                value for value in row.values() if isinstance(value, float)
            ]

        return sorted(collect_rows(result), key=sort_key)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
