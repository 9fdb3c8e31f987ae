"""Incremental refresh of the stored matches, writing only the rows that change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from lagline.changes.deliveries import apply_deliveries, get_latest_deliveries
from lagline.operators.execution import materialize, run_concurrently
from lagline.operators.grouping import union_by_name
from lagline.plans import matching
from lagline.plans.feeds import Feeds
from lagline.plans.staging import clean_recalls
from lagline.sinks.tables import TOMBSTONE_COLUMN, UpsertTable
from lagline.sinks.warehouse import SILVER, Warehouse


class StoredMatches:
    """A table of matches, stored with the outbreaks and recall calendar it was derived from.

    An outbreak's match changes exactly when its lookups in the old and new calendars differ, so an
    update never reads or joins the stored matches. Committing the matches makes the update take
    effect atomically for all three datasets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pathogens: matching.PathogenMap,
        keys: Sequence[str],
    ):
        self.table = UpsertTable(spark, f"{path}/matches", keys)
        self._spark = spark
        self._path = path
        self._pathogens = pathogens

    def calendar(self) -> DataFrame:
        """Read the recall calendar used for the current matches."""
        return self._spark.read.parquet(
            self._calendar_folder(self.table.last_commit.version)
        )

    def update(
        self,
        calendar: DataFrame,
        new_outbreaks: DataFrame | None = None,
        mark: object = "",
    ) -> DataFrame:
        """Apply a new calendar and add `new_outbreaks`, which is required on the first update.

        Returns the outbreaks whose match changed, with the structs `old_recall` and `recall`.
        """
        version = self.table.last_commit.version + 1
        calendar, added_outbreaks = run_concurrently(
            self._spark,
            lambda: self._store(calendar, self._calendar_folder(version)),
            lambda: self._store_outbreaks(new_outbreaks, version),
        )
        change_sets = [self._revised(calendar, version)] if self.table.exists else []
        if added_outbreaks is not None:
            change_sets.append(matching.look_up_recall(added_outbreaks, calendar))
        changed = union_by_name(*change_sets)
        updates = matching.select_silver_columns(
            matching.unpack_recall(changed), *self.table.keys
        )
        self.table.merge(
            updates.withColumn(TOMBSTONE_COLUMN, isnull("days_to_recall")), mark
        )
        return changed

    def _revised(self, new_calendar: DataFrame, version: int) -> DataFrame:
        """Return the previously stored outbreaks whose match changes under the new calendar."""
        old_calendar = self.calendar()
        new_entries = new_calendar.selectExpr("outbreak_date", "ranked_recalls AS now")
        # Limit the scan to the range of months whose calendar entries changed.
        month_range = (
            old_calendar.join(new_entries, "outbreak_date", "full")
            .filter("NOT ranked_recalls <=> now")
            .selectExpr("string(min(outbreak_date))", "string(max(outbreak_date))")
            .first()
        )
        outbreaks = (
            self._spark.read.parquet(f"{self._path}/outbreaks")
            .filter(col("version") < version)
            .filter(
                col("outbreak_date").between(
                    *(lit(day).cast("date") for day in month_range)
                )
            )
        )
        before = matching.look_up_recall(
            outbreaks, old_calendar, "old_recall", keep_unmatched=True
        )
        after = matching.look_up_recall(before, new_calendar, keep_unmatched=True)
        return after.filter("NOT old_recall <=> recall")

    def _store_outbreaks(
        self, outbreaks: DataFrame | None, version: int
    ) -> DataFrame | None:
        """Write the outbreaks eligible for matching, sorted by date for data skipping by month."""
        if outbreaks is None:
            return None
        facts = outbreaks.select(*self.table.keys, *matching.OUTBREAK_FACTS)
        with_pathogens = self._pathogens.list_for_outbreaks(facts)
        eligible = with_pathogens.filter(
            "outbreak_date IS NOT NULL AND size(pathogens) > 0"
        )
        path = f"{self._path}/outbreaks/version={version}"
        return self._store(eligible.sortWithinPartitions("outbreak_date"), path)

    def _calendar_folder(self, version: int) -> str:
        return f"{self._path}/calendar/slot-{version % 2}"

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def describe_changes(changed: DataFrame) -> DataFrame:
    """Return the old and new recall number, class and lag where any of the three differs."""
    templates = {
        "recall_number": "{}.recall_number",
        "classification": "{}.classification",
        "days_to_recall": "bigint(datediff({}.recall_initiation_date, outbreak_date))",
    }
    recall_structs = {"old": "old_recall", "new": "recall"}
    return changed.selectExpr(
        "outbreak_id",
        """CASE WHEN old_recall IS NULL THEN 'gained'
                WHEN recall IS NULL THEN 'lost'
                ELSE 'changed' END AS change""",
        *(
            f"{template.format(struct_name)} AS {prefix}_{name}"
            for name, template in templates.items()
            for prefix, struct_name in recall_structs.items()
        ),
    ).filter(" OR ".join(f"NOT old_{name} <=> new_{name}" for name in templates))


def refresh_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the deliveries to the stored matches and list the matches that changed.

    The first run initializes the matches from the raw tables. Reapplying deliveries is idempotent.
    """
    feeds = Feeds(spark, data_dir)
    path = Warehouse(spark, warehouse_dir).folder(SILVER, "refreshed_matches")
    store = StoredMatches(spark, path, feeds.pathogens, ["outbreak_id"])
    raw = feeds.table("raw_recalls")

    def build_calendar(recalls: DataFrame) -> DataFrame:
        candidates = feeds.pathogens.offers(
            clean_recalls(recalls), *matching.MATCH_ORDER
        )
        return matching.build_recall_calendar(candidates)

    def create_if_missing() -> None:
        if not store.table.exists:
            store.update(
                build_calendar(raw), feeds.numbered_outbreaks(*matching.OUTBREAK_FACTS)
            )

    def build_updated_calendar() -> DataFrame:
        updates = materialize(get_latest_deliveries(feeds.table("recall_updates")))
        return materialize(build_calendar(apply_deliveries(raw, updates)))

    _, updated_calendar = run_concurrently(
        spark, create_if_missing, build_updated_calendar
    )
    return describe_changes(store.update(updated_calendar))
