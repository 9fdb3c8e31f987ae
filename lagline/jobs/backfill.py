"""Backfill the year mart as of each weekly snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lagline.plans.feeds import Feeds
from lagline.plans.marts import aggregate_by_year
from lagline.plans.matching import PathogenMap, match_to_calendar, build_recall_calendar
from lagline.plans.staging import parse_recall_date, aggregate_outbreak_cohorts
from lagline.sinks.dated import DatePartitionedStore
from lagline.sinks.warehouse import GOLD, Warehouse
from lagline.sources.outbreak_exports import food_records, parse_exports
from lagline.sources.recall_files import extract_recall_records, parse_files
from lagline.sources.tables import filter_by_run_dates, run_dates

_SNAPSHOT = ("run_date",)
# The only recall fields the year mart needs; the parser skips the rest.
_RECALL_FIELDS = ("product_type", "recall_initiation_date", "reason_for_recall")


def year_mart_per_snapshot(
    recall_files: DataFrame, outbreak_files: DataFrame, pathogens: PathogenMap
) -> DataFrame:
    """Compute the year mart for all run dates in one pass by adding `run_date` to every key."""
    recalls = parse_recall_date(
        extract_recall_records(parse_files(recall_files, _RECALL_FIELDS))
    )
    calendar = build_recall_calendar(
        pathogens.offers(recalls, keep=_SNAPSHOT), _SNAPSHOT
    )
    cohorts = aggregate_outbreak_cohorts(
        food_records(parse_exports(outbreak_files)), keep=_SNAPSHOT
    )
    return aggregate_by_year(match_to_calendar(cohorts, calendar, pathogens), _SNAPSHOT)


def backfill_year_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the year mart for one or all snapshots to show how published lags were restated."""
    feeds = Feeds(spark, data_dir)
    files = [feeds.table("recall_files"), feeds.table("outbreak_files")]
    dates = run_dates(*files, only=run_date)
    marts = year_mart_per_snapshot(
        *(filter_by_run_dates(feed, dates) for feed in files), feeds.pathogens
    )
    history = DatePartitionedStore(
        spark, Warehouse(spark, warehouse_dir).folder(GOLD, "year_mart_history")
    )
    history.write(marts, dates)
    return history.read(marts.drop("run_date").schema.toDDL(), dates)
