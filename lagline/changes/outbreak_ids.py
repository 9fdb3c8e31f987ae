"""Surrogate outbreak ids that are stable across weekly snapshots.

The feed has no primary key, and staging reassigns ids for each snapshot. A report therefore
inherits the id of an identical report from the previous week, falling back to one with the same
month, state and pathogens.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, row_number

from lagline.operators.execution import materialize, run_concurrently
from lagline.operators.grouping import null_safe_join, union_by_name
from lagline.plans.staging import assign_outbreak_ids
from lagline.sinks.dated import DatePartitionedStore
from lagline.sinks.warehouse import SILVER, Warehouse
from lagline.sources.outbreak_exports import food_records, parse_exports
from lagline.sources.tables import filter_by_run_dates, read_table, run_dates

_OUTBREAK_KEY_COLUMNS = ("outbreak_year", "outbreak_month", "state", "pathogen_raw")
_REPORT_COLUMNS = ("outbreak_id", "report_key", "outbreak_key")
_INHERITED_COLUMNS = ("stable_id", "first_run_date")
_SCHEMA = (
    "outbreak_id bigint, stable_id bigint, first_run_date date, change string, "
    "report_key binary, outbreak_key binary"
)
_IDS_PER_STRETCH = 1 << 20


def compute_report_keys(outbreaks: DataFrame) -> DataFrame:
    """Return each staged outbreak's id with a full-row hash and a hash of its key columns."""

    def hash_expr(columns: Sequence[str]) -> str:
        return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"

    data_columns = outbreaks.drop("outbreak_id").columns
    keys = outbreaks.selectExpr(
        "outbreak_id", hash_expr(data_columns), hash_expr(_OUTBREAK_KEY_COLUMNS)
    )
    return materialize(keys.toDF(*_REPORT_COLUMNS))


def _with_row_number(df: DataFrame, *keys: str) -> DataFrame:
    """Add `turn`, the 1-based row number within each group of `keys`, ordered by `outbreak_id`.

    Ids are dense, so bucketing by id range spreads even a heavily skewed key across tasks.
    """
    bucketed = df.withColumn("stretch", expr(f"outbreak_id div {_IDS_PER_STRETCH}"))
    running_count = F.sum(count("*")).over(Window.partitionBy(*keys).orderBy("stretch"))
    offsets = bucketed.groupBy(*keys, "stretch").agg(
        (running_count - count("*")).alias("before")
    )
    bucket_rank = row_number().over(
        Window.partitionBy(*keys, "stretch").orderBy("outbreak_id")
    )
    joined = null_safe_join(
        bucketed, offsets.filter("before > 0"), [*keys, "stretch"], "left"
    )
    return joined.select(
        *df.columns, (coalesce("before", lit(0)) + bucket_rank).alias("turn")
    )


def _pair_by_key(df: DataFrame, key: str) -> DataFrame:
    """Pair `is_old` rows one-to-one with new rows, by key and row number within the key.

    The new row of each pair is kept, flagged `is_paired` and given the inherited columns. Unpaired
    rows keep their values.
    """
    pair_window = Window.partitionBy(key, "turn")
    pair_columns = {name: F.max(name).over(pair_window) for name in _INHERITED_COLUMNS}
    pair_columns["is_paired"] = count("*").over(pair_window) == 2
    paired = _with_row_number(df, key, "is_old").withColumns(pair_columns)
    return materialize(paired.filter("NOT (is_old AND is_paired)").drop("turn"))


def assign_stable_ids(
    previous: DataFrame | None, reports: DataFrame, run_date: date, last_id: int
) -> DataFrame:
    """Assign each report of a run date an inherited id, or a new one after `last_id`.

    `reports` is the output of `compute_report_keys`. Without a `previous` snapshot all reports are
    new, and their staged ids already serve as row numbers.
    """

    def assign_new_ids(new_reports: DataFrame, offset_column: str) -> DataFrame:
        id_exprs = (
            f"{last_id} + {offset_column} AS stable_id",
            f"DATE '{run_date}' AS first_run_date",
        )
        return new_reports.selectExpr(*_REPORT_COLUMNS, *id_exprs, "'new' AS change")

    if previous is None:
        return assign_new_ids(reports, "outbreak_id")
    old = previous.selectExpr(*_REPORT_COLUMNS, *_INHERITED_COLUMNS, "true AS is_old")
    by_report_key = _pair_by_key(
        union_by_name(old, reports.withColumn("is_old", lit(False))), "report_key"
    )
    # Materialize the unpaired rows so that counting and pairing them don't both scan all pairs.
    by_outbreak_key = _pair_by_key(
        materialize(by_report_key.filter("NOT is_paired")), "outbreak_key"
    )
    inherited = (
        df.filter("is_paired").selectExpr(
            *_REPORT_COLUMNS, *_INHERITED_COLUMNS, f"'{change}' AS change"
        )
        for df, change in ((by_report_key, "unchanged"), (by_outbreak_key, "revised"))
    )
    return union_by_name(
        *inherited,
        assign_new_ids(
            _with_row_number(by_outbreak_key.filter("NOT (is_old OR is_paired)")),
            "turn",
        ),
    )


def carry_outbreak_ids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign each outbreak an id that is stable across weekly reloads and revisions.

    Stored ids are partitioned by run date and immutable, so a rerun processes only new snapshots.
    A snapshot older than the latest processed one is rejected, as it would change existing ids.
    """
    store = DatePartitionedStore(
        spark, Warehouse(spark, warehouse_dir).folder(SILVER, "outbreak_ids")
    )
    files = read_table(spark, data_dir, "outbreak_files")
    processed = store.run_dates()
    pending = sorted({*run_dates(files)} - {*processed})
    if pending and processed and pending[0] < processed[-1]:
        raise ValueError(
            f"The snapshot of {pending[0]} came after ids were issued for {processed[-1]}"
        )

    def load_snapshot(day: date) -> DataFrame:
        records = materialize(
            food_records(parse_exports(filter_by_run_dates(files, [day])))
        )
        return compute_report_keys(assign_outbreak_ids(records))

    def get_max_stored_id() -> int:
        return store.read(_SCHEMA, processed).agg(F.max("stable_id")).first()[0] or 0

    for day in pending:
        if day == pending[0]:
            reports, last_id = run_concurrently(
                spark, partial(load_snapshot, day), get_max_stored_id
            )
        else:
            reports = load_snapshot(day)
        previous = store.read(_SCHEMA, processed[-1:]) if processed else None
        observation = Observation()
        ids = assign_stable_ids(previous, reports, day, last_id)
        store.write(
            ids.observe(observation, F.max("stable_id").alias("last_id")), [day]
        )
        last_id = max(last_id, observation.get["last_id"] or 0)
        processed.append(day)
    return store.read(_SCHEMA, processed).drop("report_key", "outbreak_key")
