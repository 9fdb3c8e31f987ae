"""Streaming jobs that match outbreaks to recalls, regardless of arrival order.

A stream-stream join would hold both feeds in state and emit every pair. These jobs maintain the
recall calendar instead, whose size does not grow with the number of recalls processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, monotonically_increasing_id

from lagline.changes.stored_matches import StoredMatches
from lagline.operators.grouping import union_by_name
from lagline.plans import matching
from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.staging import RECALL_DATE, clean_outbreaks, clean_recalls
from lagline.schemas import MAPPING_COLUMNS
from lagline.sinks.tables import OverwriteTable
from lagline.streaming.job import StreamJob

_WATCH_LIST_COLUMNS = ("outbreak_date", "state", "pathogen_raw")


def _union_staged_feeds(
    job: StreamJob, outbreak_columns: Sequence[str], recall_columns: Sequence[str]
) -> DataFrame:
    """Union both staged feeds into one stream, so a single checkpoint tracks their progress."""
    outbreaks = clean_outbreaks(job.read("raw_outbreaks"))
    recalls = clean_recalls(job.read("raw_recalls"))
    return union_by_name(
        outbreaks.selectExpr("true AS is_outbreak", *outbreak_columns),
        recalls.selectExpr("false AS is_outbreak", *recall_columns),
    )


def stream_first_recall(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each outbreak's first matching recall; a late-arriving earlier one replaces it."""
    job = StreamJob("first_recall", spark, data_dir, warehouse_dir, files_per_batch)
    pathogens = job.feeds.pathogens
    key_columns = ("batch", "row_in_batch")
    matches = StoredMatches(spark, job.folder("state"), pathogens, key_columns)

    def update_matches(batch: DataFrame, batch_id: int) -> None:
        if matches.table.has_applied(batch_id):
            return
        candidates = pathogens.offers(
            batch.filter("NOT is_outbreak"), *matching.MATCH_ORDER
        )
        if matches.table.exists:
            candidates = union_by_name(
                matching.get_calendar_candidates(matches.calendar()), candidates
            )
        key_exprs = dict(
            zip(key_columns, (lit(batch_id), monotonically_increasing_id()))
        )
        outbreaks = batch.filter("is_outbreak").withColumns(key_exprs)
        matches.update(matching.build_recall_calendar(candidates), outbreaks, batch_id)

    recall_columns = [
        name for name in matching.MATCH_ORDER if name not in MAPPING_COLUMNS
    ]
    job.for_each_batch(
        _union_staged_feeds(job, matching.OUTBREAK_FACTS, recall_columns),
        update_matches,
    )
    return matches.table.read().drop(*key_columns)


class WatchList:
    """Tracks outbreaks whose match window has closed without a recall, and the supporting state.

    Recalls are stored as distinct (pathogen, date) pairs. Outbreaks are stored as counts and evicted
    once a recall matches them, since later data cannot make them unmatched again.
    """

    def __init__(self, job: StreamJob):
        self._pathogens = job.feeds.pathogens
        self._recall_days = OverwriteTable(job.spark, job.folder("recall_days"))
        self._waiting = OverwriteTable(job.spark, job.folder("waiting"))
        self.overdue = OverwriteTable(job.spark, job.folder("overdue"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch to each table that has not already committed it."""
        if not self._recall_days.has_applied(batch_id):
            self._recall_days.replace(
                self._days_with(batch.filter("NOT is_outbreak")), batch_id
            )
        if not self._waiting.has_applied(batch_id):
            self._waiting.replace(
                self._waiting_with(batch.filter("is_outbreak")), batch_id
            )
        latest_recall_date = self._recall_days.read().agg(F.max(RECALL_DATE)).scalar()
        is_overdue = (
            datediff(latest_recall_date, "outbreak_date") > matching.HORIZON_DAYS
        )
        overdue = self._waiting.read().filter(is_overdue)
        self.overdue.replace(
            overdue.withColumnRenamed("illnesses", "total_illnesses"), batch_id
        )

    def _days_with(self, recalls: DataFrame) -> DataFrame:
        """Return the distinct (pathogen, date) pairs of the stored and new recalls.

        Unmapped recalls are kept with a null pathogen, as they also advance the latest recall date.
        """
        tagged = self._pathogens.tag_recalls(recalls, keep_untagged=True)
        new_days = tagged.select("pathogen_keyword", RECALL_DATE)
        return self._recall_days.with_rows(new_days).distinct()

    def _waiting_with(self, outbreaks: DataFrame) -> DataFrame:
        new_outbreaks = outbreaks.filter("outbreak_date IS NOT NULL").withColumn(
            "outbreaks", lit(1)
        )
        counts = count_outbreaks(
            self._waiting.with_rows(new_outbreaks), *_WATCH_LIST_COLUMNS
        )
        tagged = self._pathogens.list_for_outbreaks(counts).filter(
            "size(pathogens) > 0"
        )
        calendar = matching.build_recall_calendar(self._recall_days.read().dropna())
        matches = matching.look_up_recall(tagged, calendar, keep_unmatched=True)
        return matches.filter("recall IS NULL").select(*counts.columns)


def stream_overdue_outbreaks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a watch list of outbreaks unmatched after 180 days, as of the latest recall date."""
    job = StreamJob(
        "overdue_outbreaks", spark, data_dir, warehouse_dir, files_per_batch
    )
    watch_list = WatchList(job)
    stream = _union_staged_feeds(
        job, [*_WATCH_LIST_COLUMNS, "illnesses"], [RECALL_DATE, "reason_for_recall"]
    )
    job.for_each_batch(stream, watch_list.update)
    return watch_list.overdue.read()
