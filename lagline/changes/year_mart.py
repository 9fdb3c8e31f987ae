"""Incremental refresh of the year mart from batches of recall deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lagline.changes.deliveries import VERSION, apply_deliveries, get_latest_deliveries
from lagline.functions.parsing import compact_date
from lagline.operators.execution import materialize, run_concurrently
from lagline.plans import matching
from lagline.plans.feeds import Feeds
from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.marts import aggregate_by_year
from lagline.plans.staging import RECALL_DATE, RECALL_FILTER
from lagline.sinks.filesystem import Folder
from lagline.sinks.tables import OverwriteTable
from lagline.sinks.warehouse import GOLD, Warehouse

MART = "refreshed_year_mart"


class YearMartRefresh:
    """Maintains `gold.refreshed_year_mart` without rereading the raw tables.

    The state holds only what the mart depends on: outbreak counts by month and pathogens, and each
    recall's number, date and pathogens. Delivery ids are checkpointed after their batch is written
    to the mart. Applying a delivery is idempotent, so an interrupted run resumes with the ids not
    yet checkpointed.
    """

    def __init__(self, warehouse: Warehouse, pathogens: matching.PathogenMap):
        self._warehouse = warehouse
        self._pathogens = pathogens
        self._cohorts, self._loaded, self._delivered, self._starting_mart = (
            OverwriteTable(warehouse.spark, warehouse.folder("state", MART, name))
            for name in (
                "outbreaks",
                "loaded_recalls",
                "delivered_recalls",
                "starting_mart",
            )
        )
        self._applied = Folder(
            warehouse.spark, warehouse.folder("state", MART, "applied_ids")
        )

    @property
    def mart(self) -> OverwriteTable:
        """The table holding the current mart."""
        return self._warehouse.table(GOLD, MART)

    def start(self, cohorts: DataFrame, raw_recalls: DataFrame) -> None:
        """Initialize the mart from the outbreak cohorts and raw recalls, before any delivery."""
        with_pathogens = self._pathogens.list_for_outbreaks(cohorts)
        counts = count_outbreaks(
            with_pathogens, "outbreak_date", "outbreak_year", "pathogens"
        )
        initial_recalls = self._essentials(raw_recalls).filter("size(recalled_for) > 0")
        run_concurrently(
            self._warehouse.spark,
            lambda: self._cohorts.replace(counts),
            lambda: self._loaded.replace(initial_recalls),
        )
        initial_mart = self._starting_mart.replace(self._mart_of(self._loaded.read()))
        self._warehouse.write(GOLD, MART, initial_mart)

    def catch_up(self, deliveries: DataFrame, batches: int) -> None:
        """Apply all pending deliveries in batches, regardless of their run date."""
        if self._applied.exists():
            reader = self._warehouse.spark.read.schema("delivery_id bigint")
            deliveries = deliveries.join(
                reader.parquet(self._applied.path), "delivery_id", "anti"
            )
        pending = materialize(self._essentials(deliveries, *VERSION))
        min_id, max_id = pending.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        if min_id is None:
            return
        batch_ends = sorted(
            {min_id + (max_id - min_id) * n // batches for n in range(1, batches + 1)}
        )
        for prev_end, end in zip([min_id - 1, *batch_ends], batch_ends):
            self.apply(
                pending.filter(col("delivery_id").between(prev_end + 1, end)), mark=end
            )

    def apply(self, batch: DataFrame, mark: int) -> None:
        """Merge one `catch_up` batch, with delivery ids up to `mark`, and write the mart."""
        updates = get_latest_deliveries(self._delivered.with_rows(batch))
        recalls = apply_deliveries(
            self._loaded.read(), self._delivered.replace(updates)
        )
        self._warehouse.write(GOLD, MART, self._mart_of(recalls), mark)
        batch.select("delivery_id").write.mode("append").parquet(self._applied.path)

    def restated(self) -> DataFrame:
        """Join the current mart with each year's match count and mean lag from the initial mart."""
        previous = self._starting_mart.read().selectExpr(
            "outbreak_year",
            "matched_outbreaks AS previous_matched_outbreaks",
            "avg_days_to_recall AS previous_avg_days",
        )
        return (
            self.mart.read()
            .join(previous, "outbreak_year", "left")
            .orderBy("outbreak_year")
        )

    def _essentials(self, raw: DataFrame, *extra_columns: str) -> DataFrame:
        """Select each recall's number, pathogens and date, plus `extra_columns`.

        Records that staging would drop are kept with a null date, so that they still supersede
        earlier versions.
        """
        date_expr = (
            f"if({RECALL_FILTER}, {compact_date(RECALL_DATE)}, NULL) AS {RECALL_DATE}"
        )
        with_pathogens = self._pathogens.list_for_recalls(raw)
        return with_pathogens.selectExpr(
            "recall_number", "recalled_for", date_expr, *extra_columns
        )

    def _mart_of(self, recalls: DataFrame) -> DataFrame:
        candidates = recalls.selectExpr(
            RECALL_DATE, "explode(recalled_for) AS pathogen_keyword"
        )
        matches = matching.look_up_recall(
            self._cohorts.read(), matching.build_recall_calendar(candidates)
        )
        return aggregate_by_year(matching.unpack_recall(matches))


def refresh_year_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Apply the pending recall deliveries to the stored year mart and show what was restated."""
    feeds = Feeds(spark, data_dir)
    refresh = YearMartRefresh(Warehouse(spark, warehouse_dir), feeds.pathogens)
    if not refresh.mart.exists:
        refresh.start(feeds.cohorts(), feeds.table("raw_recalls"))
    refresh.catch_up(feeds.table("recall_updates"), batches)
    return refresh.restated()
