"""Read raw files in date directories (`2026/01/04/` or `2026-01-04/`) as input table rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    regexp_replace,
    translate,
    xxhash64,
)

from lagline.operators.execution import materialize_lookup
from lagline.sinks.filesystem import escape_glob
from lagline.sources.recall_pages import HTTP_OK

# Captures the innermost date directory and the path relative to it.
_DATED_PATH_PATTERN = r"^.*[/=](\d{4}[/-]\d{2}[/-]\d{2})/(.+)$"


def list_dated_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """List files recursively without reading them; a file outside a date directory is an error.

    `source_id` hashes a file's `run_date` and its `name` within the date directory, so it is stable
    if the root moves. `version_id` also changes with the file's size and modification time.
    """
    path_date = translate(
        regexp_extract("path", _DATED_PATH_PATTERN, 1), "/", "-"
    ).try_cast("date")
    date_error = raise_error(concat("path", lit(" lies in no dated folder")))
    run_date = coalesce(path_date, date_error)
    name = regexp_extract("path", _DATED_PATH_PATTERN, 2)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root_dir)
    )
    return files.select(
        "path",
        col("_metadata.file_path").alias("file"),
        run_date.alias("run_date"),
        name.alias("name"),
        xxhash64(run_date, name).alias("source_id"),
        xxhash64(run_date, name, "length", "modificationTime").alias("version_id"),
    )


def _collect_paths(files: DataFrame) -> list[str]:
    return [path for (path,) in files.select("path").collect()]


def read_snapshot_files(
    files: DataFrame, read_parts: Callable[[SparkSession, Sequence[str]], DataFrame]
) -> DataFrame:
    """Read the listed files as `recall_files` or `outbreak_files` rows, one per file part."""
    parts_df = read_parts(files.sparkSession, _collect_paths(files)).join(
        materialize_lookup(files), "file"
    )
    file_id = xxhash64("version_id", "part").alias("file_id")
    return parts_df.select("source_id", file_id, "run_date", "content")


def read_page_files(files: DataFrame) -> DataFrame:
    """Read the listed `<offset>.json` responses as `recall_pages` rows, one fetch per directory."""
    offset = regexp_extract("name", r"(?:^|/)(\d+)\.json$", 1).try_cast("bigint")
    filename_error = raise_error(concat("name", lit(" is not named after its offset")))
    responses_df = files.sparkSession.read.format("binaryFile").load(
        [*map(escape_glob, _collect_paths(files))]
    )
    return responses_df.join(materialize_lookup(files), "path").select(
        "source_id",
        xxhash64("run_date", regexp_replace("name", "[^/]+$", "")).alias("fetch_id"),
        coalesce(offset, filename_error).alias("page_offset"),
        "run_date",
        col("modificationTime").alias("fetched_at"),
        lit(HTTP_OK).alias("status_code"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
