"""Build all models, layer by layer, from the raw tables and the keyword map."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagline.operators.execution import create_local_df, run_concurrently
from lagline.operators.grouping import union_by_name
from lagline.plans import matching
from lagline.plans.lag_measures import count_outbreaks_by_lag
from lagline.plans.lineage import Lineage
from lagline.plans.marts import MARTS
from lagline.plans.models import register_raw_table, publish_outbreaks, publish_recalls
from lagline.sinks.warehouse import BRONZE, GOLD, RAW, SILVER, Warehouse
from lagline.sources.tables import COPY, read_table, table_path

log = logging.getLogger(__name__)

LAYERS = {
    "pathogen_mapping": RAW,
    "stage_recalls": BRONZE,
    "stage_outbreaks": BRONZE,
    "match_first_recall": SILVER,
    **dict.fromkeys(MARTS, GOLD),
}


class Sources(NamedTuple):
    """Build inputs: the names of the two raw relations, and the keyword map.

    `lineage` provides the models' lineage markers. `map_mark` is `COPY` unless the warehouse holds
    the only copy of the keyword map.
    """

    recalls: str
    outbreaks: str
    keyword_map: DataFrame
    lineage: Lineage
    map_mark: str


def open_sources(
    warehouse: Warehouse,
    data_dir: str,
    keyword_map: DataFrame,
    is_new_map: bool = False,
) -> Sources:
    """Register the raw tables in `data_dir` and return them with the keyword map as `Sources`."""
    spark = warehouse.spark
    feeds = ("recalls", "outbreaks")
    paths = (table_path(spark, data_dir, f"raw_{feed}") for feed in feeds)
    stored_map = warehouse.table(RAW, "pathogen_mapping")
    warehouse_owns_map = (
        is_new_map or stored_map.exists and not stored_map.has_applied(COPY)
    )
    return Sources(
        *(register_raw_table(warehouse, data_dir, feed) for feed in feeds),
        keyword_map,
        Lineage(spark, *paths, lambda: keyword_map),
        "" if warehouse_owns_map else COPY,
    )


class BuildError(RuntimeError):
    """Some models failed. Their downstream models were skipped, and all others were built."""

    def __init__(self, failed: Sequence[str], skipped: Sequence[str]):
        super().__init__(
            f"Failed: {', '.join(failed)}. Skipped: {', '.join(skipped) or 'none'}."
        )
        self.failed = failed
        self.skipped = skipped


class StaleModelError(LookupError):
    """A model is missing or stale and must be built before it can be used."""


class _ModelSkipped(Exception):
    """A model was skipped because an upstream dependency was not built."""


def build_mart(name: str, matches: DataFrame) -> DataFrame:
    """Build the named mart from the rows of the silver model."""
    return MARTS[name].build(count_outbreaks_by_lag(matches, *MARTS[name].columns))


def build_models(
    warehouse: Warehouse, sources: Sources, strict: bool = False, **prebuilt: DataFrame
) -> dict[str, DataFrame]:
    """Build and publish every model not passed in `prebuilt`; return all relations by name.

    All builds start concurrently, and each blocks on its dependencies. The matches are written
    once, so the four marts aggregate exactly the same rows.
    """
    spark = warehouse.spark
    lineage = sources.lineage
    futures = {}

    def wait_for(name: str) -> DataFrame:
        if futures[name].exception():
            raise _ModelSkipped(name)
        return futures[name].result()

    def publish_keyword_map() -> DataFrame:
        stored_map, _ = run_concurrently(
            spark,
            lambda: warehouse.write(
                RAW, "pathogen_mapping", sources.keyword_map, sources.map_mark
            ),
            lambda: lineage.matches,
        )
        return stored_map

    def publish_matches() -> DataFrame:
        pathogens = matching.PathogenMap(wait_for("pathogen_mapping"))
        calendar = matching.materialize_calendar(wait_for("stage_recalls"), pathogens)
        matches = matching.match_to_calendar(
            wait_for("stage_outbreaks"), calendar, pathogens
        )
        silver_df = matching.select_silver_columns(matches, "outbreak_id")
        return warehouse.write(SILVER, "match_first_recall", silver_df, lineage.matches)

    def publish_mart(name: str) -> DataFrame:
        mart_df = build_mart(name, wait_for("match_first_recall"))
        return warehouse.write(GOLD, name, mart_df, lineage.matches)

    builders = {
        "pathogen_mapping": publish_keyword_map,
        "stage_recalls": lambda: publish_recalls(warehouse, sources.recalls, strict),
        "stage_outbreaks": lambda: publish_outbreaks(
            warehouse, spark.table(sources.outbreaks), lineage.staged_outbreaks, strict
        ),
        "match_first_recall": publish_matches,
        **{name: partial(publish_mart, name) for name in MARTS},
        **{name: partial(prebuilt.get, name) for name in prebuilt},
    }
    with ThreadPoolExecutor(len(builders)) as pool:
        for name, builder in builders.items():
            futures[name] = pool.submit(inheritable_thread_target(spark)(builder))
    _report_outcomes({name: future.exception() for name, future in futures.items()})
    return {name: future.result() for name, future in futures.items()}


def _report_outcomes(errors: dict[str, BaseException | None]) -> None:
    skipped = [
        name for name, error in errors.items() if isinstance(error, _ModelSkipped)
    ]
    failed = [name for name, error in errors.items() if error and name not in skipped]
    log.info("Built %s", ", ".join(name for name, error in errors.items() if not error))
    for name in failed:
        log.error("Could not build %s.%s: %s", LAYERS[name], name, errors[name])
    if failed:
        raise BuildError(failed, skipped) from errors[failed[0]]


def count_rows(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """Count rows and matched outbreaks per model. The match counts must agree across models."""
    match_count_exprs = {SILVER: "1", GOLD: "matched_outbreaks"}
    count_dfs = [
        model.selectExpr(
            f"'{LAYERS[name]}' AS layer",
            f"'{name}' AS model",
            "1 AS n",
            f"{match_count_exprs.get(LAYERS[name], 'NULL')} AS matches",
        )
        for name, model in models.items()
    ]
    zero_counts = [
        (LAYERS[name], name, 0, 0 if LAYERS[name] in match_count_exprs else None)
        for name in models
    ]
    return (
        union_by_name(
            create_local_df(
                spark, zero_counts, "layer string, model string, n int, matches bigint"
            ),
            *count_dfs,
        )
        .groupBy("layer", "model")
        .agg(F.sum("n").alias("row_count"), F.sum("matches").alias("matched_outbreaks"))
    )


def build_all_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the keyword map, staging models, matches and marts in order; return their row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    sources = open_sources(
        warehouse, data_dir, read_table(spark, data_dir, "pathogen_mapping")
    )
    return count_rows(spark, build_models(warehouse, sources, strict))


def open_models(warehouse: Warehouse, layers: Sequence[str]) -> dict[str, DataFrame]:
    """Return the stored keyword map and the models in the given layers, keyed by catalog name.

    Raises `StaleModelError` if a model is missing or was not built from the current inputs.
    """
    spark = warehouse.spark
    stored_map = warehouse.table(RAW, "pathogen_mapping")
    if not stored_map.exists:
        raise StaleModelError(f"No models have been built in {warehouse.root}")
    sources = open_sources(warehouse, warehouse.root, stored_map.read())
    models = {
        "pathogen_mapping": sources.keyword_map,
        "stage_recalls": publish_recalls(warehouse, sources.recalls),
    }
    for name, layer in LAYERS.items():
        if layer not in layers or name in models:
            continue
        table = warehouse.table(layer, name)
        lineage = sources.lineage
        if not table.has_applied(
            lineage.staged_outbreaks if layer == BRONZE else lineage.matches
        ):
            reason = "older than its raw load or the map" if table.exists else "missing"
            raise StaleModelError(f"{layer}.{name} in {warehouse.root} is {reason}")
        schema_ddl = table.read().schema.toDDL()
        models[name] = spark.table(
            warehouse.attach(layer, name, schema_ddl, table.location)
        )
    return models
