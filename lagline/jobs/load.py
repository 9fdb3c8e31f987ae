"""Loading: a run date's snapshot replaces the all-text tables `raw.recalls` and `raw.outbreaks`."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from lagline.jobs.ingest import land_exports
from lagline.operators.execution import (
    ObservedCounts,
    create_local_df,
    run_concurrently,
)
from lagline.schemas import OUTBREAK_COLUMNS, RECALL_COLUMNS
from lagline.sinks.landing import LandingZone
from lagline.sinks.warehouse import RAW, Warehouse
from lagline.sources.recall_files import (
    parse_files,
    parse_snapshot_files,
    extract_recall_records,
    get_rejected_files,
)
from lagline.sources.tables import (
    filter_by_run_dates,
    read_table,
    count_rows_per_run,
    run_dates,
)

log = logging.getLogger(__name__)

RAW_COLUMNS = {"recalls": RECALL_COLUMNS, "outbreaks": OUTBREAK_COLUMNS}

_SHORT_HASH = "xxhash64(file_id) & 65535"
_REPORT_SCHEMA = "table_name string, run_date date, files_read bigint, rows_before bigint, rows_after bigint"


class Load(NamedTuple):
    """The result of a load: the table's current contents and its row counts before and after."""

    table_name: str
    rows: DataFrame
    rows_before: int
    rows_after: int


def replace_raw(
    warehouse: Warehouse, name: str, records: DataFrame, run_date: date | None
) -> Load:
    """Overwrite a raw table with a run date's records, adding an ingestion timestamp.

    If `run_date` is None, the feed has no snapshots and an existing table is left unchanged.
    """
    table = warehouse.table(RAW, name)
    rows_before = table.read().count() if table.exists else 0
    if run_date is None and table.exists:
        log.warning("There is no snapshot to load, so %s.%s stays as it is", RAW, name)
        return Load(name, table.read(), rows_before, rows_before)
    timestamped_df = records.selectExpr(
        *RAW_COLUMNS[name], "current_timestamp() AS ingested_at"
    )
    observed = ObservedCounts(timestamped_df, {"loaded": "true"})
    loaded_df = warehouse.write(RAW, name, observed.rows, mark=run_date or "")
    load = Load(name, loaded_df, rows_before, observed.counts()["loaded"])
    log.info(
        "Loaded %d rows into %s.%s, which had %d",
        load.rows_after,
        RAW,
        name,
        rows_before,
    )
    return load


def load_recall_files(
    warehouse: Warehouse, files: DataFrame, dates: Sequence[date]
) -> Load:
    """Overwrite `raw.recalls` from the given dates' JSON array files; quarantine malformed files.

    Records are written directly to the table. An observation collects a short hash of each
    malformed file's ID, so quarantining reparses only those files and a few hash collisions.
    """
    files = filter_by_run_dates(files, dates)
    observation = Observation()
    hashes = expr(f"collect_set(if(records IS NULL, {_SHORT_HASH}, NULL)) AS hashes")
    records = extract_recall_records(
        parse_snapshot_files(files).observe(observation, hashes)
    )
    load = replace_raw(warehouse, "recalls", records, max(dates, default=None))
    if dates:
        hashes_sql = ", ".join(map(str, observation.get["hashes"])) or "NULL"
        candidate_files = files.filter(f"{_SHORT_HASH} IN ({hashes_sql})")
        rejected = get_rejected_files(parse_files(candidate_files, RECALL_COLUMNS[:1]))
        LandingZone(warehouse).rejected_recall_files.write(rejected, dates)
    return load


def load_outbreak_files(
    warehouse: Warehouse, files: DataFrame, dates: Sequence[date]
) -> Load:
    """Land the CSV exports of those dates and replace `raw.outbreaks` with what was landed."""
    zone = LandingZone(warehouse)
    land_exports(zone, files, dates)
    return replace_raw(
        warehouse, "outbreaks", zone.read_outbreaks(dates), max(dates, default=None)
    )


def load_raw_recalls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite the raw recall table with a run date's snapshot (the latest by default)."""
    files = read_table(spark, data_dir, "recall_files")
    latest = run_dates(files, only=run_date)[-1:]
    return load_recall_files(Warehouse(spark, warehouse_dir), files, latest).rows


def load_raw_outbreaks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite the raw outbreak table with a run date's snapshot (the latest by default)."""
    files = read_table(spark, data_dir, "outbreak_files")
    latest = run_dates(files, only=run_date)[-1:]
    return load_outbreak_files(Warehouse(spark, warehouse_dir), files, latest).rows


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite both raw tables for one run date and report files read and rows before and after.

    Defaults to the latest date present in both feeds. A date missing from either feed is rejected
    before any table is modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    recall_files = read_table(spark, data_dir, "recall_files")
    outbreak_files = read_table(spark, data_dir, "outbreak_files")
    files_read = count_rows_per_run(recall_files, outbreak_files, only=run_date)
    if not files_read:
        return create_local_df(spark, [], _REPORT_SCHEMA)
    snapshot_date = max(files_read)
    loads = run_concurrently(
        spark,
        lambda: load_recall_files(warehouse, recall_files, [snapshot_date]),
        lambda: load_outbreak_files(warehouse, outbreak_files, [snapshot_date]),
    )
    report = [
        (load.table_name, snapshot_date, file_count, load.rows_before, load.rows_after)
        for load, file_count in zip(loads, files_read[snapshot_date])
    ]
    return create_local_df(spark, report, _REPORT_SCHEMA)
