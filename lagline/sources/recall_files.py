"""Parse recall snapshot files, each containing one JSON array of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, coalesce, col, octet_length, transform

from lagline.functions.json_text import array_objects, parse_json_strict
from lagline.operators.execution import repartition_by_size, spread
from lagline.schemas import RECALL_COLUMNS, string_schema


def parse_files(files: DataFrame, columns: Sequence[str] = RECALL_COLUMNS) -> DataFrame:
    """Parse each file into `records` with `columns` as strings, or set its `rejected_content`.

    A file that is not a valid JSON array is rejected entirely, so that a truncated file is not
    mistaken for a smaller snapshot. Object-only arrays, the common case, are parsed in one pass.
    """
    return _parse_json_content(spread(files, "file_id"), columns)


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Parse one run date's files as in `parse_files`, using partitions of bounded size.

    Files that arrived together are stored together, so a single input split may contain them all.
    """
    return _parse_json_content(
        repartition_by_size(files, octet_length("content"), "file_id"), RECALL_COLUMNS
    )


def _parse_json_content(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    content = col("content")
    record_schema = f"struct<{string_schema(columns)}>"
    parsed_array = parse_json_strict(content, f"array<{record_schema}>")
    parsed_elements = transform(
        array_objects(content), lambda text: parse_json_strict(text, record_schema)
    )
    records = coalesce(array_compact(parsed_array), parsed_elements)
    return files.withColumn("records", records).selectExpr(
        "file_id",
        "run_date",
        "records",
        "if(records IS NULL, content, NULL) AS rejected_content",
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files rejected by `parse_files`, with their raw content."""
    rejected_df = parsed_df.filter("rejected_content IS NOT NULL")
    return rejected_df.selectExpr("file_id", "run_date", "rejected_content AS content")


def extract_recall_records(parsed_df: DataFrame) -> DataFrame:
    """Flatten the parsed files into one row per record; missing fields are null."""
    return _explode_records(parsed_df).select("file_id", "run_date", "record.*")


def extract_json_records(files: DataFrame) -> DataFrame:
    """Explode valid files into one row per record, with all fields as a JSON string in `record`."""
    json_records = array_objects(col("content"))
    return _explode_records(
        spread(files, "file_id").withColumn("records", json_records)
    )


def _explode_records(files: DataFrame) -> DataFrame:
    # With a plain explode, Spark adds a filter for empty arrays that parses every file again.
    records_df = files.selectExpr(
        "file_id", "run_date", "explode_outer(records) AS record"
    )
    return records_df.filter("record IS NOT NULL")
