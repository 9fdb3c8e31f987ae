"""Parse outbreak CSV exports, whose columns may be reordered or missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, get, octet_length

from lagline.functions.csv_text import csv_cells, csv_records
from lagline.operators.execution import (
    repartition_by_size,
    materialize,
    spread,
    with_column_no_pushdown,
)
from lagline.schemas import OUTBREAK_COLUMNS, OUTBREAK_HEADERS
from lagline.sources.tables import read_table

# Missing-value tokens written by spreadsheets and statistics packages.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_HEADERS_SQL = ", ".join(f"'{header}'" for header in OUTBREAK_HEADERS)


def _cell_sql(column: str) -> str:
    """Build SQL for a column's raw value, which is null if missing from the file or record."""
    return f"get(cells, positions[{OUTBREAK_COLUMNS.index(column)}])"


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, with its `cells` and the known headers' `positions`.

    `kind` is 'header', 'rejected' (more cells than the header), 'food' or 'other'. Every file has
    exactly one header row, even an empty file. `line` is retained only for rejected records.
    """
    return _parse_records(spread(files, "file_id"))


def _parse_records(files: DataFrame) -> DataFrame:
    metadata_cols = ("file_id", "run_date", "width", "extra_headers", "positions")
    records_df = (
        files.withColumn("lines", csv_records(col("content")))
        .withColumn("header", coalesce(csv_cells(get("lines", 0)), array()))
        .selectExpr(
            "*",
            "size(header) AS width",
            f"size(filter(header, name -> name NOT IN ({_HEADERS_SQL}))) AS extra_headers",
            f"transform(array({_HEADERS_SQL}), name -> int(array_position(header, name)) - 1)"
            " AS positions",
        )
        .selectExpr(*metadata_cols, "posexplode_outer(lines) AS (record_number, line)")
        .withColumn("cells", csv_cells(col("line")))
    )
    kind_sql = f"""CASE WHEN coalesce(record_number, 0) = 0 THEN 'header'
                    WHEN size(cells) > width THEN 'rejected'
                    WHEN {_cell_sql("primary_mode")} = 'Food' THEN 'food'
                    ELSE 'other' END"""
    rejected_line = expr("if(kind = 'rejected', line, NULL)")
    return with_column_no_pushdown(records_df, "kind", expr(kind_sql)).withColumn(
        "line", rejected_line
    )


def normalize_nulls(value_sql: str) -> str:
    """Build SQL that converts empty strings and null tokens to null."""
    return f"if({value_sql} IN ('', {_NULL_TOKENS_SQL}), NULL, {value_sql})"


def materialize_exports(files: DataFrame) -> DataFrame:
    """Parse records once, as in `parse_exports`, and materialize them in columnar form for reuse.

    Each has its position, `kind` and `line`; foodborne ones have `food_records` values.
    """
    records_df = _parse_records(
        repartition_by_size(files, octet_length("content"), "file_id")
    )
    value_exprs = (
        f"if(kind = 'food', {normalize_nulls(_cell_sql(name))}, NULL) AS {name}"
        for name in OUTBREAK_COLUMNS
    )
    position_cols = ("run_date", "file_id", "record_number")
    return materialize(
        records_df.selectExpr(*position_cols, "kind", "line", *value_exprs)
    )


def food_records(records_df: DataFrame) -> DataFrame:
    """Select foodborne records as raw strings, converting empty cells and null tokens to null."""
    value_exprs = (
        f"{normalize_nulls(_cell_sql(name))} AS {name}" for name in OUTBREAK_COLUMNS
    )
    return records_df.filter("kind = 'food'").selectExpr("run_date", *value_exprs)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records that have too many cells, with their source file and position."""
    return records_df.filter("kind = 'rejected'").select(
        "run_date", "file_id", "record_number", "line"
    )


def count_records(records_df: DataFrame) -> DataFrame:
    """Count each file's records by kind, its null tokens, and its missing and extra headers."""
    null_token_count_sql = " + ".join(
        f"if({_cell_sql(name)} IN ({_NULL_TOKENS_SQL}), 1, 0)"
        for name in OUTBREAK_COLUMNS
    )
    missing_count_sql = f"{len(OUTBREAK_COLUMNS)} - size(array_remove(positions, -1))"
    return records_df.groupBy("file_id", "run_date").agg(
        expr("count_if(kind <> 'header') AS records_read"),
        expr("count_if(kind = 'rejected') AS records_rejected"),
        expr("count_if(kind = 'food') AS food_records"),
        expr("count_if(kind = 'other') AS other_records"),
        expr(
            f"sum(if(kind IN ('food', 'other'), {null_token_count_sql}, 0)) AS null_word_cells"
        ),
        expr(f"sum(if(kind = 'header', {missing_count_sql}, 0)) AS missing_headers"),
        expr("sum(if(kind = 'header', extra_headers, 0)) AS extra_headers"),
    )


def outbreak_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts for every export, so that no record is dropped silently."""
    return count_records(parse_exports(read_table(spark, data_dir, "outbreak_files")))
