"""Staged feeds and matches for a data directory, computed on demand.

If the directory is a warehouse whose models are up to date with their inputs, those models are
read instead of recomputed.
"""

from collections.abc import Callable
from functools import cached_property, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lagline.operators.execution import materialize_lookup, spread, run_concurrently
from lagline.plans import staging
from lagline.plans.lag_measures import count_outbreaks
from lagline.plans.lineage import Lineage
from lagline.plans.matching import (
    HORIZON_DAYS,
    MATCH_ORDER,
    PathogenMap,
    match_to_calendar,
    build_recall_calendar,
)
from lagline.sinks.warehouse import BRONZE, SILVER, Warehouse
from lagline.sources.tables import read_table, table_path

T = TypeVar("T")

_REQUIRED_COLUMNS = ("outbreak_date", "pathogen_raw")
_COHORT_COLUMNS = ("outbreak_year", "outbreak_month", *_REQUIRED_COLUMNS)
_LAG_COLUMNS = (staging.RECALL_DATE, "days_to_recall")


class Feeds:
    """Entry point for all reports that read a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._stored_calendars: dict[tuple[str, ...], DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def pathogens(self) -> PathogenMap:
        """The pathogen keyword mapping, cached on first access."""
        return PathogenMap(self.table("pathogen_mapping"))

    @cached_property
    def lineage(self) -> Lineage:
        """The input fingerprints for models built from this directory."""
        raw_paths = map(
            partial(table_path, self.spark, self.data_dir),
            ("raw_recalls", "raw_outbreaks"),
        )
        return Lineage(self.spark, *raw_paths, lambda: self.table("pathogen_mapping"))

    @cached_property
    def built_outbreaks(self) -> DataFrame | None:
        """The folder's `bronze.stage_outbreaks`, if it has one that is up to date."""
        table = Warehouse(self.spark, self.data_dir).table(BRONZE, "stage_outbreaks")
        is_current = table.exists and table.has_applied(self.lineage.staged_outbreaks)
        return table.read() if is_current else None

    @cached_property
    def built_matches(self) -> DataFrame | None:
        """The folder's `silver.match_first_recall`, if it has one that is up to date."""
        table = Warehouse(self.spark, self.data_dir).table(SILVER, "match_first_recall")
        return (
            table.read()
            if table.exists and table.has_applied(self.lineage.matches)
            else None
        )

    def _has_built_matches(self, columns: tuple[str, ...]) -> bool:
        return self.built_matches is not None and {*columns} <= {
            *self.built_matches.columns
        }

    def recalls(self, *raw_cols: str) -> DataFrame:
        """Return staged recalls, plus any requested raw columns."""
        return staging.clean_recalls(self.table("raw_recalls"), raw_cols)

    def spread_recalls(self) -> DataFrame:
        """Return staged recalls partitioned across all cores, for tokenization-heavy work."""
        return staging.clean_recalls(spread(self.table("raw_recalls")))

    def outbreaks(self) -> DataFrame:
        """Return staged outbreaks without ids."""
        if self.built_outbreaks is not None:
            return self.built_outbreaks.drop("outbreak_id")
        return staging.clean_outbreaks(self.table("raw_outbreaks"))

    def cohorts(self, *keys: str) -> DataFrame:
        """Count staged outbreaks by month, pathogen text and the staged columns in `keys`."""
        if self.built_outbreaks is not None:
            return count_outbreaks(
                self.built_outbreaks, *dict.fromkeys([*_COHORT_COLUMNS, *keys])
            )
        return staging.aggregate_outbreak_cohorts(self.table("raw_outbreaks"), *keys)

    def numbered_outbreaks(self, *columns: str, store: bool = False) -> DataFrame:
        """Return staged outbreaks with their id, date, pathogen text and the requested columns."""
        selected_cols = list(dict.fromkeys([*_REQUIRED_COLUMNS, *columns]))
        if self.built_outbreaks is not None:
            return self.built_outbreaks.select("outbreak_id", *selected_cols)
        return staging.assign_outbreak_ids(
            self.table("raw_outbreaks"), selected_cols, store
        )

    def number_while(
        self, build_lookup: Callable[[], T], *columns: str
    ) -> tuple[DataFrame, T]:
        """Materialize `numbered_outbreaks` and run `build_lookup` concurrently; return both results."""
        number_outbreaks = partial(self.numbered_outbreaks, *columns, store=True)
        return tuple(run_concurrently(self.spark, number_outbreaks, build_lookup))

    def calendar(
        self, *recall_cols: str, horizon_days: int = HORIZON_DAYS
    ) -> DataFrame:
        """Build the recall calendar with at least the requested recall columns."""
        recalls = staging.parse_recall_date(self.table("raw_recalls"))
        candidates = self.pathogens.offers(recalls, *recall_cols)
        return build_recall_calendar(candidates, horizon_days=horizon_days)

    def matched_cohorts(self, *columns: str, keep_unmatched: bool = False) -> DataFrame:
        """Return cohort-level matches, for aggregating by the given outbreak or recall columns.

        Both feeds are pre-aggregated during the scan, so only the two aggregates are joined.
        """
        if not keep_unmatched and self._has_built_matches(columns):
            keys = dict.fromkeys([*_COHORT_COLUMNS, *_LAG_COLUMNS, *columns])
            return self.pathogens.list_for_outbreaks(
                count_outbreaks(self.built_matches, *keys)
            )
        outbreak_cols, recall_cols = _split_columns_by_feed(columns)
        cache = self._stored_calendars
        calendar = (
            cache[recall_cols] if recall_cols in cache else self.calendar(*recall_cols)
        )
        cohorts = self.cohorts(*outbreak_cols)
        return match_to_calendar(cohorts, calendar, self.pathogens, keep_unmatched)

    def matches(self, *columns: str, keep_unmatched: bool = False) -> DataFrame:
        """Return outbreak-level matches with `outbreak_id` and the given columns of either feed."""
        if keep_unmatched or not self._has_built_matches(columns):
            return self.match(*columns, keep_unmatched=keep_unmatched)
        selected_cols = dict.fromkeys(
            ["outbreak_id", *_REQUIRED_COLUMNS, *_LAG_COLUMNS, *columns]
        )
        return self.pathogens.list_for_outbreaks(
            self.built_matches.select(*selected_cols)
        )

    def match(self, *columns: str, keep_unmatched: bool = False) -> DataFrame:
        """Recompute `matches`, caching the materialized calendar for reuse by `matched_cohorts`."""
        outbreak_cols, recall_cols = _split_columns_by_feed(columns)
        outbreaks, calendar = self.number_while(
            lambda: materialize_lookup(self.calendar(*recall_cols)), *outbreak_cols
        )
        self._stored_calendars[recall_cols] = calendar
        return match_to_calendar(outbreaks, calendar, self.pathogens, keep_unmatched)


def _split_columns_by_feed(
    columns: tuple[str, ...],
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Split `columns` into outbreak columns and recall columns."""
    recall_cols = tuple(name for name in columns if name in MATCH_ORDER)
    return tuple(name for name in columns if name not in recall_cols), recall_cols
