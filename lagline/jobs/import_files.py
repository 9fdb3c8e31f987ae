"""Incremental import of snapshot, export, page and keyword map files into a data directory."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from lagline.functions.json_text import parse_json_strict
from lagline.operators.execution import (
    create_local_df,
    materialize_lookup,
    materialize,
    run_concurrently,
)
from lagline.operators.grouping import count_changes, union_by_name
from lagline.schemas import FILE_SCHEMA
from lagline.sinks.filesystem import Folder
from lagline.sinks.warehouse import RAW, Warehouse
from lagline.sources.dated_files import (
    list_dated_files,
    read_page_files,
    read_snapshot_files,
)
from lagline.sources.keyword_map import default_keyword_map, read_keyword_map
from lagline.sources.large_files import (
    SMALL_FILE_OPTIONS,
    read_csv_files,
    read_json_arrays,
)
from lagline.sources.outbreak_exports import food_records, parse_exports
from lagline.sources.recall_files import parse_files, extract_recall_records
from lagline.sources.tables import filter_by_run_dates, read_table, table_path

log = logging.getLogger(__name__)

_READERS = {
    "recall_files": partial(read_snapshot_files, read_parts=read_json_arrays),
    "outbreak_files": partial(read_snapshot_files, read_parts=read_csv_files),
    "recall_pages": read_page_files,
}
_FEEDS = {"recall_files": "recalls", "outbreak_files": "outbreaks"}

BeforeWrite = Callable[[str, Sequence[date]], None]


def import_files(
    spark: SparkSession,
    data_dir: str,
    recall_files: str | None = None,
    outbreak_files: str | None = None,
    recall_pages: str | None = None,
    keyword_map: str | None = None,
    *,
    before_write: BeforeWrite = lambda table, dates: None,
) -> None:
    """Import new and changed files from the given directories, skipping unchanged ones.

    A recall file that isn't a valid JSON array is rejected entirely until it is fixed. The
    `raw.imported_*` tables list every file seen. `keyword_map` is the path to a CSV file; without
    it, a data directory that has no map gets the built-in one. The `before_write` callback receives
    a table's name and the only run dates that can change, before its rows are overwritten.
    """
    source_dirs = zip(_READERS, (recall_files, outbreak_files, recall_pages))
    tasks = (
        partial(_import, spark, data_dir, *source, before_write)
        for source in source_dirs
        if source[1]
    )
    run_concurrently(spark, *tasks)
    if keyword_map or not _has_table(spark, data_dir, "pathogen_mapping"):
        mapping_df = (
            read_keyword_map(spark, keyword_map)
            if keyword_map
            else default_keyword_map(spark)
        )
        Warehouse(spark, data_dir).write(RAW, "pathogen_mapping", mapping_df)


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, table_path(spark, data_dir, name)).exists()


def _import(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    before_write: BeforeWrite,
) -> None:
    """Overwrite each new or changed file's partition, and only then add it to the manifest."""
    warehouse = Warehouse(spark, data_dir)
    target = Folder(spark, f"{data_dir}/{table}.parquet")
    if target.is_file() or target.names("*.parquet"):
        raise ValueError(
            f"{target.path} holds rows that no import has stored by run date"
        )
    manifest = warehouse.table(RAW, f"imported_{table}")
    files = list_dated_files(spark, folder)
    observation = Observation()
    files = (
        files.join(manifest.read(), "version_id", "anti") if manifest.exists else files
    )
    metrics = count("*").alias("files"), collect_set("run_date").alias("dates")
    files = materialize(files.observe(observation, *metrics))
    if not observation.get["files"]:
        return

    content_df = materialize(_READERS[table](files), **SMALL_FILE_OPTIONS)
    malformed = content_df.filter(lit(False))
    if table == "recall_files":
        malformed = content_df.filter(
            parse_json_strict(col("content"), "array<string>").isNull()
        )
    rejected = materialize_lookup(
        malformed.selectExpr("source_id", "true AS is_rejected").distinct()
    )
    before_write(table, sorted(observation.get["dates"]))
    writer = content_df.join(rejected, "source_id", "anti").write.partitionBy(
        "run_date", "source_id"
    )
    writer = writer.options(partitionOverwriteMode="dynamic", **SMALL_FILE_OPTIONS)
    writer.parquet(target.path, mode="overwrite")

    new_entries = files.drop("file").join(rejected, "source_id", "left").fillna(False)
    for file in new_entries.filter("is_rejected").toLocalIterator():
        log.warning("Rejected %s, which is not a valid JSON array", file.path)
    log.info("Read %d new or changed files for %s", observation.get["files"], table)
    unchanged_entries = (
        [manifest.read().join(files, "source_id", "anti")] if manifest.exists else []
    )
    warehouse.write(
        RAW, f"imported_{table}", union_by_name(new_entries, *unchanged_entries)
    )


def _stored_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if _has_table(spark, data_dir, table):
        return read_table(spark, data_dir, table)
    return create_local_df(spark, [], FILE_SCHEMA)


def _stored_records(
    table: str, files: DataFrame, affected_dates: Sequence[date]
) -> DataFrame:
    """Return each record's `feed`, `run_date` and `length`, plus a `digest` on `affected_dates`.

    Other records only need counting. Their digest is null, so tasks pre-aggregate them by length.
    """
    if table == "recall_files":
        records = extract_recall_records(parse_files(files))
    else:
        records = food_records(parse_exports(files))
    columns = records.drop("file_id", "run_date").columns
    is_affected = col("run_date").isin(*affected_dates)
    return records.select(
        lit(_FEEDS[table]).alias("feed"),
        "run_date",
        is_affected.alias("is_touched"),
        when(is_affected, unhex(sha2(to_json(struct(*columns)), 256))).alias("digest"),
        length(concat_ws("", *columns)).alias("length"),
    )


def _report(before: DataFrame, after: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Summarize record changes per snapshot; `before` covers only the affected run dates."""
    count_exprs = {
        "records_before": "if(is_touched, rows_before, rows_after)",
        "records_after": "rows_after",
        "records_added": "if(is_touched, rows_added, 0)",
        "records_removed": "rows_removed",
    }
    sum_exprs = (
        f"sum({expr}) FILTER (WHERE run_date IS NOT NULL) AS {name}"
        for name, expr in count_exprs.items()
    )
    totals = map(F.expr, (*sum_exprs, "sum(text_length) AS text_length"))
    changes = count_changes(
        before, after, "feed", "run_date", "is_touched", text_length="length"
    )
    return (
        union_by_name(changes, snapshots)
        .groupBy("feed", "run_date")
        .agg(*totals)
        .fillna(0)
    )


def import_landed_snapshots(
    spark: SparkSession,
    data_dir: str,
    recall_files: str | None = None,
    outbreak_files: str | None = None,
) -> DataFrame:
    """Import snapshots from the given directories and report record changes per stored snapshot."""
    affected_dates = dict.fromkeys(_FEEDS, ())
    before = []

    def capture_old_records(table: str, dates: Sequence[date]) -> None:
        affected_dates[table] = dates
        files = filter_by_run_dates(_stored_files(spark, data_dir, table), dates)
        before.append(materialize(_stored_records(table, files, dates)))

    import_files(
        spark, data_dir, recall_files, outbreak_files, before_write=capture_old_records
    )
    records, snapshots = [], []
    for table, feed in _FEEDS.items():
        files = _stored_files(spark, data_dir, table)
        records.append(_stored_records(table, files, affected_dates[table]))
        snapshots.append(files.select(lit(feed).alias("feed"), "run_date"))
    after = union_by_name(*records)
    # Materialize the report, since the next import may overwrite the files it reads.
    return materialize(
        _report(
            union_by_name(after.limit(0), *before), after, union_by_name(*snapshots)
        )
    )
