"""Parse stored responses from the paginated recall API.

A fetch pages through the results and stops at the first invalid page or at the API's offset
limit. Pages stored beyond that point are not trusted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    expr,
    from_json,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    size,
    struct,
    when,
)

from lagline.functions.json_text import is_json_object, objects_only, parse_json_strict
from lagline.operators.execution import (
    materialize_lookup,
    materialize,
    spread,
    repartition_if_skewed,
)
from lagline.sources.tables import read_table

# Exclusive upper bound on the offsets the API accepts.
OFFSET_LIMIT = 26_000
HTTP_OK = 200

_FETCH_KEYS = ("run_date", "fetch_id")


def _parse_body(body: Column) -> Column:
    return parse_json_strict(body, "struct<meta: string, results: array<string>>")


def inspect_pages(pages_df: DataFrame, offset_limit: int = OFFSET_LIMIT) -> DataFrame:
    """Return each page's `records` as JSON strings, its reported `total` and any `stop_reason`.

    Non-object elements of the results become null in `records`, which preserves record indexes.
    """
    body = col("body")
    results = col("page.results")
    stop_reason = (
        when(col("page_offset") >= offset_limit, "limit")
        .when(col("status_code") != HTTP_OK, "http_error")
        .when(size(results) > 0, None)
        .when(is_json_object(body), "no_results")
        .otherwise("bad_body")
    )
    meta = from_json("page.meta", "results struct<total: bigint>")
    return pages_df.withColumn("page", _parse_body(body)).select(
        *_FETCH_KEYS,
        "page_offset",
        stop_reason.alias("stop_reason"),
        meta["results"]["total"].alias("total"),
        objects_only(results, body, lambda text: _parse_body(text)["results"]).alias(
            "records"
        ),
    )


def extract_fetched_records(
    pages_df: DataFrame, offset_limit: int = OFFSET_LIMIT
) -> DataFrame:
    """Return one row per record before each fetch's stop offset, as a JSON string in `record`.

    Pages are parsed during the scan and materialized. Only their keys are shuffled, to find
    duplicates and pages past a stop. The offset limit bounds the window partition of each fetch.

    A run date's pages may be skewed into a few input splits. If so, they are first repartitioned
    across all cores; otherwise only a few tasks would parse them and read them back.
    """
    in_range_df = pages_df.filter(col("page_offset") < offset_limit)
    balanced_df = repartition_if_skewed(
        in_range_df, octet_length("body"), "fetch_id", "page_offset"
    )
    parsed_df = inspect_pages(balanced_df, offset_limit).drop("total")
    materialized_df = materialize(
        parsed_df.withColumn("page_id", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy(*_FETCH_KEYS).orderBy("page_offset")
    offsets_df = materialized_df.groupBy(*_FETCH_KEYS, "page_offset").agg(
        F.min("page_id").alias("first_id"),
        count("*").alias("copies"),
        (F.sum(count("stop_reason")).over(cumulative_window) > 0).alias("is_stopped"),
    )
    flagged_offsets_df = materialize_lookup(
        offsets_df.filter("is_stopped OR copies > 1")
    )
    return (
        materialized_df.join(flagged_offsets_df, [*_FETCH_KEYS, "page_offset"], "left")
        .filter("first_id IS NULL OR page_id = first_id AND NOT is_stopped")
        .select(*_FETCH_KEYS, "page_offset", posexplode_outer("records"))
        .toDF(*_FETCH_KEYS, "page_offset", "record_index", "record")
        .filter("record IS NOT NULL")
    )


def summarize_fetches(
    pages_df: DataFrame, offset_limit: int = OFFSET_LIMIT
) -> DataFrame:
    """Summarize each fetch's stop offset and reason, page and record counts, and completeness.

    Only a few metrics per page are shuffled. The offset limit bounds the list of valid pages.
    """
    page_stats_df = (
        inspect_pages(pages_df, offset_limit)
        .withColumn("records", size(array_compact("records")))
        .distinct()
    )
    is_stop = col("stop_reason").isNotNull()
    fetches_df = page_stats_df.groupBy(*_FETCH_KEYS).agg(
        count("*").alias("pages"),
        F.min(when(is_stop, struct("page_offset", "stop_reason"))).alias("stop"),
        collect_list(when(~is_stop, struct("page_offset", "records", "total"))).alias(
            "good"
        ),
    )
    retained_pages_sql = (
        "filter(good, page -> stop IS NULL OR page.page_offset < stop.page_offset)"
    )
    return (
        fetches_df.withColumn("kept", expr(retained_pages_sql))
        .selectExpr(
            *_FETCH_KEYS,
            "stop.page_offset AS stop_offset",
            "coalesce(stop.stop_reason, 'none') AS stop_reason",
            "cast(size(kept) AS bigint) AS pages_kept",
            "pages - size(kept) AS pages_dropped",
            "aggregate(kept.records, 0L, (so_far, n) -> so_far + n) AS records_fetched",
            "array_max(kept.total) AS reported_total",
        )
        .withColumn(
            "is_complete", expr("coalesce(records_fetched >= reported_total, false)")
        )
    )


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches ended early, since a failed page otherwise causes silent data loss."""
    pages_df = read_table(spark, data_dir, "recall_pages")
    return summarize_fetches(spread(pages_df, "fetch_id", "page_offset"))
