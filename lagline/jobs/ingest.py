"""Ingest stored recall API pages and CSV exports into the landing zone."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from lagline.operators.execution import run_concurrently
from lagline.sinks.landing import LandingZone
from lagline.sinks.warehouse import Warehouse
from lagline.sources.outbreak_exports import get_rejected_records, materialize_exports
from lagline.sources.recall_pages import extract_fetched_records
from lagline.sources.tables import filter_by_run_dates, read_table, run_dates

log = logging.getLogger(__name__)


class ExportCounts(NamedTuple):
    """Counts of records read, kept and rejected from one run date's exports."""

    read: int
    kept: int
    rejected: int


def land_pages(
    zone: LandingZone, pages: DataFrame, dates: Sequence[date]
) -> dict[date, int]:
    """Land the recall records fetched on the given run dates and return the count per date."""
    records = extract_fetched_records(filter_by_run_dates(pages, dates))
    _, count_rows = run_concurrently(
        pages.sparkSession,
        lambda: zone.land_recalls(records, dates),
        records.groupBy("run_date").count().collect,
    )
    counts = dict.fromkeys(dates, 0) | dict(count_rows)
    for run_date, count in counts.items():
        log.info("Landed %d recall records for %s", count, run_date)
    return counts


def land_exports(
    zone: LandingZone, files: DataFrame, dates: Sequence[date]
) -> dict[date, ExportCounts]:
    """Land the foodborne reports for the given run dates and quarantine malformed records."""
    conditions = ("kind <> 'header'", "kind = 'food'", "kind = 'rejected'")
    records = materialize_exports(filter_by_run_dates(files, dates))
    *_, count_rows = run_concurrently(
        files.sparkSession,
        lambda: zone.land_outbreaks(records.filter("kind = 'food'"), dates),
        lambda: zone.rejected_outbreaks.write(get_rejected_records(records), dates),
        records.groupBy("run_date")
        .agg(*(count_if(expr(cond)) for cond in conditions))
        .collect,
    )
    counts = dict.fromkeys(dates, ExportCounts(0, 0, 0))
    counts |= {run_date: ExportCounts(*values) for run_date, *values in count_rows}
    for run_date in dates:
        log.info(
            "Outbreak records for %s: read %d, kept %d, rejected %d",
            run_date,
            *counts[run_date]
        )
    return counts


def ingest_recall_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest recall API pages for one or all run dates and return the landed records."""
    zone = LandingZone(Warehouse(spark, warehouse_dir))
    pages = read_table(spark, data_dir, "recall_pages")
    dates = run_dates(pages, only=run_date)
    land_pages(zone, pages, dates)
    return zone.read_recalls(dates)


def ingest_outbreak_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest CSV exports for one or all run dates and return the landed foodborne reports."""
    zone = LandingZone(Warehouse(spark, warehouse_dir))
    files = read_table(spark, data_dir, "outbreak_files")
    dates = run_dates(files, only=run_date)
    land_exports(zone, files, dates)
    return zone.read_outbreaks(dates)
