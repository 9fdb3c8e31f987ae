"""Tests for recall fetches too large for a single task, using synthetic API pages."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from lagline import queries
from lagline.operators import execution
from lagline.sinks.landing import LandingZone
from tests.awkward import KEYWORDS, RUN_DATES
from tests.support import make_page, override_spark_conf, write_tables

DAY = RUN_DATES[0]
RECALL_NUMBERS = [f"F-{number:04}" for number in range(1000)]


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(execution, "PORTION_BYTES", 2_000)


@pytest.mark.parametrize("name", ["weekly_refresh", "ingest_recall_pages"])
def test_pages_in_skewed_split_are_landed_in_chunks(spark, tmp_path, warehouse, name):
    records = [{"recall_number": number} for number in RECALL_NUMBERS]
    valid_pages = [
        make_page(DAY, records[n::200]) | {"fetch_id": n} for n in range(200)
    ]
    failed_pages = [
        page | {"page_offset": 100, "status_code": 500} for page in valid_pages[:10]
    ]
    pages_after_failure = [page | {"page_offset": 200} for page in valid_pages[:10]]
    data_dir = write_tables(
        tmp_path / "data",
        recall_pages=[
            *pages_after_failure,
            *valid_pages,
            *failed_pages,
            *valid_pages[5:15],
        ],
        outbreak_files=[
            {"file_id": 0, "run_date": DAY, "content": "Primary Mode\nFood\n"}
        ],
        pathogen_mapping=KEYWORDS,
    )

    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        getattr(queries, name)(spark, data_dir, warehouse.root)

    zone = LandingZone(warehouse)
    assert (
        sorted(row.recall_number for row in zone.read_recalls([DAY]).collect())
        == RECALL_NUMBERS
    )
    files = Path(zone.recalls.path, f"run_date={DAY}").glob("part-*")
    assert (
        max(len(file.read_text().splitlines()) for file in files)
        < len(RECALL_NUMBERS) / 4
    )


@pytest.mark.parametrize("busy_splits", range(5))
def test_scan_is_repartitioned_only_if_at_least_half_the_cores_are_idle(
    spark, busy_splits
):
    df = spark.range(0, 4, 1, 4)
    row_bytes = when(col("id") < busy_splits, 10_000)
    is_shuffled = execution.repartition_if_skewed(df, row_bytes, "id") is not df
    assert is_shuffled == (busy_splits in (1, 2))


def test_duplicate_keys_from_different_splits_are_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 1000, 1, 10).withColumn("key", lit(0))
    repartitioned_df = execution.repartition_if_skewed(
        duplicates_df, expr("if(id < 100, 1000, 1)"), "key"
    )
    rows_per_partition = dict(
        repartitioned_df.groupBy(spark_partition_id()).count().collect()
    )
    assert repartitioned_df is not duplicates_df
    assert (
        sum(rows_per_partition.values()) == 1000
        and max(rows_per_partition.values()) < 500
    )
