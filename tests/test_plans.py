"""Test the physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lagline import queries
from lagline.changes.deliveries import filter_newer_deliveries
from lagline.operators.execution import materialize_lookup, materialize
from lagline.operators.grouping import null_safe_join
from lagline.operators.horizon import filter_to_earliest_days
from lagline.plans.feeds import Feeds
from lagline.plans.matching import MATCH_ORDER
from lagline.quality.declared import find_duplicate_recall_numbers
from lagline.sources import recall_pages
from lagline.sources.tables import filter_by_run_dates, read_table
from tests.awkward import RUN_DATES
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_page,
    override_spark_conf,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "lag_by_category",
        "range_matches_by_day",
        "match_ambiguity",
        "match_on_food_vehicle",
        "recall_prior_outbreaks",
        "keyword_near_misses",
        "pathogen_month_panel",
    ],
)
def test_uses_equi_joins_when_broadcast_is_disabled(spark, awkward_dir, plan, name):
    with override_spark_conf(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.crossJoin.enabled": "false"}
    ):
        result_df = getattr(queries, name)(spark, awkward_dir)
        assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan(result_df))
        assert_same_rows(result_df, run_reference_sql(name, awkward_dir))


def test_summary_prunes_columns_and_pushes_down_filters(spark, sample_dir, plan):
    plan_text = plan(queries.lag_by_period(spark, sample_dir))
    assert set(
        re.findall("ReadSchema: struct<(.*)>", plan_text.replace(":string", ""))
    ) == {
        "year,month,primary_mode,etiology",
        "product_type,reason_for_recall,recall_initiation_date",
    }
    assert (
        "EqualTo(primary_mode,Food)" in plan_text
        and "EqualTo(product_type,Food)" in plan_text
    )


def test_tagging_recalls_requires_no_exchange(spark, sample_dir, plan):
    assert "Exchange" not in plan(queries.tag_recalls(spark, sample_dir))


def test_run_date_filter_is_pushed_down(spark, sample_dir, plan):
    files_df = filter_by_run_dates(
        read_table(spark, sample_dir, "recall_files"), RUN_DATES[:1]
    )
    assert f"EqualTo(run_date,{RUN_DATES[0]})" in plan(files_df)


@pytest.mark.parametrize("copies", [1, 2, 1001])
def test_page_bodies_are_never_shuffled(spark, plan, monkeypatch, copies):
    captured_dfs = []
    original_materialize = recall_pages.materialize
    monkeypatch.setattr(
        recall_pages,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    page = make_page(RUN_DATES[0], [{"status": "x"}])
    pages_df = spark.range(0, copies, 1, 4).select(
        *(lit(v).alias(k) for k, v in page.items())
    )
    records_df = recall_pages.extract_fetched_records(pages_df)
    assert records_df.count() == 1
    assert all(") Exchange" not in plan(df) for df in [*captured_dfs, records_df])


def test_calendar_filters_to_earliest_days_before_sorting(
    spark, large_sample_dir, capsys
):
    feeds = Feeds(spark, large_sample_dir)
    feeds.calendar(*MATCH_ORDER).explain()
    plan_nodes = re.findall(
        "SortAggregate|HashAggregate|BroadcastHashJoin", capsys.readouterr().out
    )
    assert set(plan_nodes[plan_nodes.index("BroadcastHashJoin") + 1 :]) == {
        "HashAggregate"
    }
    tagged_df = feeds.pathogens.tag_recalls(feeds.recalls())
    assert (
        filter_to_earliest_days(tagged_df, ["pathogen_keyword"], MATCH_ORDER[0]).count()
        < tagged_df.count()
    )


def test_sample_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    assert "row_number(), 20, Partial" in plan(
        queries.match_review_sample(spark, sample_dir)
    )


def test_lookup_broadcast_depends_on_uncompressed_size(spark, plan):
    df = spark.range(10)
    compressible_df = spark.range(1000).selectExpr("id", "repeat('x', 2000) AS x")
    assert "BroadcastHashJoin" in plan(
        df.join(materialize_lookup(compressible_df, 3_000_000), "id")
    )
    assert "Broadcast" not in plan(
        df.join(materialize_lookup(compressible_df, 1_000_000), "id")
    )
    with override_spark_conf(spark, NO_BROADCAST_SETTINGS):
        assert "Broadcast" not in plan(
            df.join(materialize_lookup(compressible_df), "id")
        )


@pytest.fixture
def strained(spark):
    """Return a session where small tables trigger AQE skew join handling without forcing it."""
    session = spark.newSession()
    for key, value in {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def hot_recalls(strained):
    """Return skewed recalls where 90% of rows share one recall number."""
    return strained.range(0, 200_000, 1, 8).selectExpr(
        "id",
        "string(if(id % 10 = 0, id % 100, -1)) AS recall_number",
        "string(id) AS recalling_firm",
        "date(NULL) AS recall_initiation_date",
    )


def test_null_safe_join_splits_skewed_partitions(hot_recalls, plan):
    max_ids_df = hot_recalls.groupBy("recall_number").agg(F.max("id").alias("last"))
    latest_df = null_safe_join(hot_recalls, max_ids_df, ["recall_number"]).filter(
        "id >= last"
    )
    assert len(latest_df.collect()) == 11
    assert "skew=true" in plan(latest_df)


def test_duplicate_recall_check_splits_skewed_partitions(hot_recalls, plan):
    duplicates_df = find_duplicate_recall_numbers(hot_recalls)
    assert max(row.versions for row in duplicates_df.collect()) == 180_000
    assert "skew=true" in plan(duplicates_df)


def test_merge_aggregates_hot_key_before_shuffle(hot_recalls, capsys):
    target_df = hot_recalls.selectExpr(
        "recall_number",
        "current_date() AS run_date",
        "id AS delivery_id",
        "'kept' AS change",
    )
    filter_newer_deliveries(
        target_df, materialize(target_df.drop("change").limit(1))
    ).explain()
    plan_nodes = re.findall("Exchange|Aggregate|Range", capsys.readouterr().out)
    assert plan_nodes[plan_nodes.index("Range") - 1] == "Aggregate"
