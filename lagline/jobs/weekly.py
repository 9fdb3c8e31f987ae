"""The weekly job: land and load both feeds, build all models and run data quality checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from lagline.jobs.build import (
    LAYERS,
    build_models,
    count_rows,
    open_models,
    open_sources,
)
from lagline.jobs.ingest import land_exports, land_pages
from lagline.jobs.load import RAW_COLUMNS, replace_raw
from lagline.operators.execution import create_local_df, run_concurrently
from lagline.quality.declared import check_staged
from lagline.sinks.dated import MissingSnapshotError
from lagline.sinks.landing import LandingZone
from lagline.sinks.warehouse import BRONZE, GOLD, RAW, Warehouse
from lagline.sources.tables import read_table, run_dates

log = logging.getLogger(__name__)

STAGES = ("land", "load", "build", "check")

_YEAR_MART_SCHEMA = (
    "outbreak_year bigint, matched_outbreaks bigint, avg_days_to_recall double, "
    "median_days_to_recall double, total_illnesses bigint, total_hospitalizations bigint, "
    "yoy_change_in_avg_days double"
)


@dataclass
class WeeklyRun:
    """A run of the weekly pipeline for a single run date.

    Each stage reads only the previous stage's stored output and overwrites its own. An interrupted
    run can therefore be restarted from the beginning or resumed from the failed stage. A stage
    fails if its input was stored for a different run date.
    """

    warehouse: Warehouse
    run_date: date
    pages: DataFrame
    exports: DataFrame
    keyword_map: DataFrame
    strict: bool = False
    row_counts: dict[str, dict[str, int]] = field(default_factory=dict, init=False)
    failed_rules: list[Row] = field(default_factory=list, init=False)

    def run(self, stages: Sequence[str] = STAGES) -> "WeeklyRun":
        """Run the given stages in pipeline order, stopping at the first error."""
        handlers = dict(zip(STAGES, (self._land, self._load, self._build, self._check)))
        for stage in sorted(stages, key=STAGES.index):
            self.row_counts[stage] = handlers[stage]()
            log.info(
                "%s: finished %s with %s", self.run_date, stage, self.row_counts[stage]
            )
        return self

    def _land(self) -> dict[str, int]:
        zone = LandingZone(self.warehouse)
        dates = [self.run_date]
        recall_counts, outbreak_counts = run_concurrently(
            self.warehouse.spark,
            lambda: land_pages(zone, self.pages, dates),
            lambda: land_exports(zone, self.exports, dates),
        )
        return {
            "recalls": recall_counts[self.run_date],
            "outbreaks": outbreak_counts[self.run_date].kept,
        }

    def _load(self) -> dict[str, int]:
        zone = LandingZone(self.warehouse)
        recalls = zone.read_recalls([self.run_date])
        outbreaks = zone.read_outbreaks([self.run_date])
        loads = run_concurrently(
            self.warehouse.spark,
            lambda: replace_raw(self.warehouse, "recalls", recalls, self.run_date),
            lambda: replace_raw(self.warehouse, "outbreaks", outbreaks, self.run_date),
        )
        return {load.table_name: load.rows_after for load in loads}

    def _build(self) -> dict[str, int]:
        self._require_loaded()
        sources = open_sources(self.warehouse, self.warehouse.root, self.keyword_map)
        models = build_models(self.warehouse, sources, self.strict)
        report = count_rows(self.warehouse.spark, models).collect()
        counts = {row.model: row.row_count for row in report}
        return {name: counts[name] for name in LAYERS}

    def _check(self) -> dict[str, int]:
        """Run the quality rules, write the report table and log failures. No rows are dropped."""
        self._require_loaded()
        models = open_models(self.warehouse, [BRONZE])
        recalls = models["stage_recalls"]
        outbreaks = models["stage_outbreaks"]
        report = self.warehouse.write(
            BRONZE, "quality_report", check_staged(recalls, outbreaks)
        )
        rules = report.collect()
        self.failed_rules = [rule for rule in rules if not rule.passed]
        for rule in self.failed_rules:
            qualified_column = f"{rule.model}.{rule.column_name}"
            log.warning(
                "%s fails %s in %d rows", qualified_column, rule.rule, rule.failing_rows
            )
        return {"rules": len(rules), "failed_rules": len(self.failed_rules)}

    def _require_loaded(self) -> None:
        for name in RAW_COLUMNS:
            if not self.warehouse.table(RAW, name).has_applied(self.run_date):
                raise MissingSnapshotError(
                    f"{RAW}.{name} is not loaded for {self.run_date}"
                )


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    strict: bool = False,
    first_stage: str = STAGES[0],
) -> DataFrame:
    """Run the weekly job end to end and return the stored year mart.

    Defaults to the latest run date present in both feeds; earlier dates are not backfilled. To
    resume a failed run, pass the failed stage as `first_stage`.
    """
    if first_stage not in STAGES:
        raise ValueError(f"The first stage must be one of {', '.join(STAGES)}")
    warehouse = Warehouse(spark, warehouse_dir)
    pages, exports, keyword_map = (
        read_table(spark, data_dir, name)
        for name in ("recall_pages", "outbreak_files", "pathogen_mapping")
    )
    dates = run_dates(pages, exports, only=run_date)
    if not dates:
        return create_local_df(spark, [], _YEAR_MART_SCHEMA)
    weekly_run = WeeklyRun(warehouse, dates[-1], pages, exports, keyword_map, strict)
    weekly_run.run(STAGES[STAGES.index(first_stage) :])
    return warehouse.table(GOLD, "mart_lag_by_year").read().orderBy("outbreak_year")
