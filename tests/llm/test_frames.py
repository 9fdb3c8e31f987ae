"""Tests for the shared DataFrame helpers under key skew and task failures."""

from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc

from lagline.llm import frames


def test_prefix_sums_follow_sort_order_within_each_group(spark):
    df = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 AS n", "if(id % 9 = 0, 1, NULL) AS g"
    )
    rows = frames.with_exclusive_prefix_sums(
        df, ["g"], [desc("n")], before="n"
    ).collect()
    for group in (None, 1):
        group_rows = sorted((row for row in rows if row.g == group), reverse=True)
        assert [row.before for row in group_rows] == [
            *accumulate((row.n for row in group_rows[:-1]), initial=0)
        ]


def test_skewed_group_of_identical_rows_is_spread_across_partitions(spark):
    session, partitioned_dfs = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def materialize_and_capture(df):
        partitioned_dfs.append(frames.materialize(df))
        return partitioned_dfs[0]

    skewed_df = session.range(0, 8000, 1, 8).selectExpr("'hot' AS g", "1 AS n")
    positioned_df = frames.with_position(
        skewed_df, ["g"], ["n"], materialize_and_capture
    )
    assert sorted(row.position for row in positioned_df.collect()) == list(range(8000))
    assert (
        max(size for _, size in partitioned_dfs[0].groupBy("_range").count().collect())
        <= 3000
    )


def test_retried_task_is_counted_once(spark):
    def count_after_failing_once(batches):
        counts = sum(np.bincount(batch["key"], minlength=5000) for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")
        return counts

    keys_df = spark.range(0, 15_000, 1, 4).selectExpr("id % 5000 AS key")
    assert (
        frames.sum_over_partitions(keys_df, count_after_failing_once, 5000) == 3
    ).all()


def test_scratch_tables_are_deleted_on_job_failure(spark):
    with pytest.raises(ZeroDivisionError), frames.scratch_tables() as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise ZeroDivisionError
    assert not file.exists()
