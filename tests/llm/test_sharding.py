from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from lagline.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    hash_to_ring,
    write_shards,
)
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    create_documents_df,
    make_edge_case_rows,
)


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_balanced(rows, num_shards):
    sizes = Counter(row["shard"] for row in rows)
    counts = [sizes[shard] for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("slack", [0, 0.1])
def test_hash_ring_assignment_matches_sequential_reference(spark, slack):
    num_shards, virtual_nodes = 5, 4
    replicas_df = spark.range(virtual_nodes).select(
        "id", explode(lit(list(range(num_shards)))).alias("shard")
    )
    ring = sorted(replicas_df.select(hash_to_ring("shard", "id"), "shard").collect())
    ring_position = hash_to_ring(col("doc_id").cast("string"))
    unassigned = sorted(
        ids(spark, 503)
        .select(xxhash64(ring_position), ring_position, "doc_id")
        .collect()
    )
    capacity = compute_shard_capacities(503, num_shards, slack)
    load = [0] * num_shards
    expected = []
    while unassigned:
        available_nodes = [node for node in ring if load[node[1]] < capacity[node[1]]]
        batch, unassigned = unassigned, []
        for row in batch:
            _, shard = available_nodes[
                bisect_left(available_nodes, (row[1],)) % len(available_nodes)
            ]
            if load[shard] < capacity[shard]:
                expected.append((row[2], shard, load[shard]))
                load[shard] += 1
            else:
                unassigned.append(row)
    assigned_df = assign_shards(
        ids(spark, 503), num_shards, slack=slack, virtual_nodes=virtual_nodes
    )
    assert sorted(assigned_df.collect()) == sorted(expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(assign_shards(ids(spark, 9000), n).drop("slot").collect()) for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 9000 * 0.18


def test_shards_stay_balanced_under_key_skew(spark):
    skewed_df = spark.range(3000).selectExpr("if(id % 2 = 0, 7, id) AS doc_id")
    assert_balanced(assign_shards(skewed_df, 4).toArrow().to_pylist(), 4)


def test_edge_case_rows_are_preserved_and_sharded_deterministically(
    spark, odd, tmp_path
):
    rows = collect_and_check_passthrough(
        write_shards(odd, str(tmp_path / "out"), 3), "shard", "slot"
    )
    assert_balanced(rows, 3)
    assert to_multiset(rows, "doc_id", "text", "source") == to_multiset(
        make_edge_case_rows(), "doc_id", "text", "source"
    )
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
    rerun_rows = assign_shards(odd.repartition(5), 3).toArrow().to_pylist()
    columns = ("doc_id", "text", "shard", "slot")
    assert to_multiset(rerun_rows, *columns) == to_multiset(rows, *columns)


def test_fewer_rows_than_shards(spark, nothing, tmp_path):
    assert_balanced(
        assign_shards(create_documents_df(spark, make_edge_case_rows()[:3]), 8)
        .toArrow()
        .to_pylist(),
        8,
    )
    assert write_shards(nothing, str(tmp_path / "out"), 8).isEmpty()


def test_rejects_hash_ring_too_large_to_broadcast(nothing):
    with pytest.raises(ValueError):
        assign_shards(nothing, 100_000)
