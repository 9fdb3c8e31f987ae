"""Entry points that build individual models from a data directory.

Functions that take a `warehouse_dir` publish their result there and in the catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from lagline.operators.execution import materialize_lookup, run_concurrently
from lagline.plans import marts, matching, staging
from lagline.plans.feeds import Feeds
from lagline.quality.unreadable import require_parseable
from lagline.schemas import INPUT_SCHEMAS, MAPPING_COLUMNS
from lagline.sinks.warehouse import BRONZE, GOLD, RAW, SILVER, Warehouse
from lagline.sources.tables import table_path


def register_raw_table(warehouse: Warehouse, data_dir: str, feed: str) -> str:
    """Register a raw table from `data_dir` as `raw.<feed>` without copying its data."""
    table_name = f"raw_{feed}"
    path = table_path(warehouse.spark, data_dir, table_name)
    if warehouse.root != data_dir.rstrip("/"):
        warehouse.note_source(table_name, path)
    return warehouse.attach(RAW, feed, INPUT_SCHEMAS[table_name], path)


def publish_recalls(
    warehouse: Warehouse, source_table: str, strict: bool = False
) -> DataFrame:
    """Publish `bronze.stage_recalls` as a view, since it is cheap to compute and large to store."""
    if strict:
        require_parseable(warehouse.spark.table(source_table), "raw_recalls")
    return warehouse.create_view(
        BRONZE, "stage_recalls", staging.clean_recalls_query(source_table)
    )


def publish_outbreaks(
    warehouse: Warehouse, raw_df: DataFrame, fingerprint: str, strict: bool = False
) -> DataFrame:
    """Publish `bronze.stage_outbreaks` as a table, so that its readers don't sort it again."""
    if strict:
        require_parseable(raw_df, "raw_outbreaks")
    return warehouse.write(
        BRONZE, "stage_outbreaks", staging.assign_outbreak_ids(raw_df), fingerprint
    )


def stage_recalls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage food recalls with parsed dates and a Class I flag; `strict` raises on invalid dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    return publish_recalls(
        warehouse, register_raw_table(warehouse, data_dir, "recalls"), strict
    )


def stage_outbreaks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean foodborne outbreaks and assign IDs; `strict` raises on invalid years or months."""
    feeds = Feeds(spark, data_dir)
    raw_df = feeds.table("raw_outbreaks")
    fingerprint = feeds.lineage.staged_outbreaks
    return publish_outbreaks(
        Warehouse(spark, warehouse_dir), raw_df, fingerprint, strict
    )


def tag_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each outbreak to every keyword map row whose pathogen it mentions."""
    feeds = Feeds(spark, data_dir)
    outbreaks = feeds.numbered_outbreaks()
    return feeds.pathogens.tag_outbreaks(outbreaks, MAPPING_COLUMNS)


def tag_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each recall to every keyword map row whose keyword appears in the recall reason."""
    feeds = Feeds(spark, data_dir)
    return feeds.pathogens.tag_recalls(feeds.recalls(), MAPPING_COLUMNS).select(
        "recall_number", "recall_initiation_date", "classification", *MAPPING_COLUMNS
    )


def range_matches_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day in an outbreak's match window that has a recall for its pathogen."""
    feeds = Feeds(spark, data_dir)
    recall_days = matching.aggregate_recall_days(feeds.recalls(), feeds.pathogens)
    outbreaks, recall_lookup = feeds.number_while(
        lambda: materialize_lookup(recall_days)
    )
    return matching.join_recall_days(outbreaks, recall_lookup, feeds.pathogens)


def match_first_recall(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each outbreak to its pathogen's first recall within 180 days and compute the lag."""
    feeds = Feeds(spark, data_dir)
    fingerprint, matches = run_concurrently(
        spark,
        lambda: feeds.lineage.matches,
        lambda: feeds.match(*matching.OUTBREAK_FACTS, *matching.MATCH_ORDER),
    )
    silver_df = matching.select_silver_columns(matches, "outbreak_id")
    return Warehouse(spark, warehouse_dir).write(
        SILVER, "match_first_recall", silver_df, fingerprint
    )


def _publish_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    mart = marts.MARTS[name]
    mart_df = mart.build(Feeds(spark, data_dir).matched_cohorts(*mart.columns))
    return (
        Warehouse(spark, warehouse_dir).write(GOLD, name, mart_df).orderBy(mart.order)
    )


def mart_lag_by_pathogen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate lag and harm by pathogen category and first-listed pathogen, shortest lag first."""
    return _publish_mart(spark, data_dir, warehouse_dir, "mart_lag_by_pathogen")


def mart_lag_by_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate lag and harm by outbreak year, with the year-over-year change in mean lag."""
    return _publish_mart(spark, data_dir, warehouse_dir, "mart_lag_by_year")


def mart_lag_by_food_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate lag and harm by food category and pathogen category, shortest lag first."""
    return _publish_mart(spark, data_dir, warehouse_dir, "mart_lag_by_food_category")


def mart_recall_severity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate lag and harm by recall class and pathogen category, shortest lag first."""
    return _publish_mart(spark, data_dir, warehouse_dir, "mart_recall_severity")


def dashboard_lag_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute lag metrics for all dashboard filter combinations, as medians are non-additive."""
    cube = marts.build_lag_cube(
        Feeds(spark, data_dir).matched_cohorts(*marts.DASHBOARD_FILTERS)
    )
    return Warehouse(spark, warehouse_dir).write(GOLD, "dashboard_lag_cube", cube)
