"""Test operators against reference results, covering small-data and large-data code paths."""

import random
from datetime import date, timedelta
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_distinct,
    input_file_name,
    lit,
    sort_array,
)

from lagline.operators.components import ConnectedComponents
from lagline.operators.execution import (
    ObservedCounts,
    create_local_df,
    materialize,
    get_shared_dir,
    run_concurrently,
)
from lagline.operators.grouping import get_first_rows, get_latest_rows, null_safe_join
from lagline.operators.horizon import get_first_per_window
from lagline.operators.keywords import KeywordTable
from lagline.operators.numbering import number_rows
from lagline.operators.rules import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Rule, check_rules
from lagline.operators.similarity import (
    MISS_RATE,
    assign_lsh_buckets,
    find_similar_sets,
)
from tests import brute_force
from tests.support import InjectedFailure, inject_failure, override_spark_conf


def nulls_last_key(row) -> list:
    return [(value is None, value or "") for value in row]


@pytest.mark.parametrize("max_block_rows", [10_000, 1], ids=["by_value", "by_range"])
def test_rows_are_numbered_without_gaps(spark, max_block_rows):
    rng = random.Random(1)
    values = ["10", "2", "", None, "é", "😀", "￿"]
    rows = [tuple(rng.choices(values, k=3)) for _ in range(2000)]
    df = materialize(create_local_df(spark, rows, "a string, b string, c string"))
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            df, ["a"], ["b", "c"], "n", max_block_rows=max_block_rows
        )
        expected = [
            (n, *row) for n, row in enumerate(sorted(rows, key=nulls_last_key), 1)
        ]
        assert sorted(numbered_df.collect()) == expected


@pytest.mark.parametrize("max_block_rows", [10_000, 1], ids=["by_value", "by_range"])
def test_row_numbers_are_stable_across_task_retries(spark, max_block_rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    input_df = spark.range(0, 3000, 1, 3).selectExpr("id DIV 100 AS block", "id")
    numbered_df = number_rows(
        input_df, ["block"], ["id"], "n", inject_task_failure, True, max_block_rows
    )
    assert sorted(numbered_df.select("n", "id").collect()) == [
        (n + 1, n) for n in range(3000)
    ]


def test_numbering_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 200_000, 1, 16).selectExpr("'x' AS a", "'y' AS b")
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(duplicates_df, ["a"], ["b"], "n")
    task_counts_df = numbered_df.groupBy(input_file_name()).count()
    assert task_counts_df.agg(F.max("count")).first()[0] <= 75_000
    assert numbered_df.agg(count_distinct("n"), F.max("n")).first() == (
        200_000,
        200_000,
    )


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inlined", "joined"])
def test_keywords_match_as_literal_substrings(spark, inline_limit):
    pairs = [
        ("A.b", "dot"),
        ("é", "accent"),
        ("ab", "two"),
        ("BA", "two"),
        ("a\nb", "line"),
    ]
    texts = ["xa.B", "axb", "É😀aba", "a\nb", "", None, "xa.B"]
    table = KeywordTable(
        create_local_df(spark, pairs, "keyword string, label string"), inline_limit
    )
    df = create_local_df(spark, list(enumerate(texts)), "n int, text string")
    expected = [["dot"], [], ["accent", "two"], ["line"], [], [], ["dot"]]
    labelled_df = table.with_labels(df, "text", "keyword", "label", "labels")
    assert [row.labels for row in labelled_df.orderBy("n").collect()] == expected
    tagged_df = table.tag(df, "text", "keyword", ["label"], keep_untagged=True).drop(
        "text"
    )
    assert sorted(tagged_df.collect()) == [
        (n, label) for n, labels in enumerate(expected) for label in labels or [None]
    ]


def test_first_event_per_window(spark):
    rng = random.Random(2)
    days = [date(1969, 1, 1) + timedelta(rng.randrange(900)) for _ in range(15)]
    events = [
        (rng.choice("ab"), rng.choice(days), rng.choice(["1", "2", None]))
        for _ in range(40)
    ]
    expected = []
    for start in (
        date(year, month, 1) for year in range(1968, 1972) for month in range(1, 13)
    ):
        for key in "ab":
            window_events = [
                e for e in events if e[0] == key and 0 <= (e[1] - start).days <= 45
            ]
            expected += [
                (start, *event)
                for event in sorted(window_events, key=nulls_last_key)[:1]
            ]
    events_df = create_local_df(
        spark, [*events, ("a", None, "0")], "key string, day date, n string"
    )
    first_events_df = get_first_per_window(
        events_df, ["key"], ["day", "n"], 45, "start"
    )
    assert sorted(first_events_df.collect()) == expected


def test_grouping_operators_handle_nulls(spark):
    rows = [(None, None, "a"), (None, 2, None), (None, 2, "b"), ("k", 1, "c")]
    df = create_local_df(spark, rows, "key string, n int, text string")
    first_rows_df = get_first_rows(df, ["key"], ["n", "text"])
    assert set(first_rows_df.collect()) == {(None, 2, "b"), ("k", 1, "c")}
    assert set(get_latest_rows(df, ["key"], ["text"]).collect()) == {
        (None, 2, "b"),
        ("k", 1, "c"),
    }
    assert null_safe_join(df, first_rows_df.select("key"), ["key"]).count() == 4


@pytest.mark.parametrize("finish_edges", [10_000, 20], ids=["direct", "contracted"])
def test_connected_components_handle_long_chains(spark, finish_edges):
    names = [str(n) for n in random.Random(3).sample(range(1000), 400)]
    keys_by_node = {name: {f"k{n}", f"k{n + 1}"} for n, name in enumerate(names[:200])}
    keys_by_node |= {name: {"hot"} for name in names[200:350]}
    keys_by_node |= {name: {f"pair{n // 2}"} for n, name in enumerate(names[350:390])}
    keys_by_node |= {name: set() for name in names[390:]}
    rows = [(node, key) for node, keys in keys_by_node.items() for key in [*keys, None]]
    memberships_df = create_local_df(spark, rows, "node string, key string")
    labelled_df = ConnectedComponents(memberships_df, finish_edges).label(
        memberships_df
    )
    components = (
        labelled_df.groupBy("component").agg(sort_array(collect_set("node"))).collect()
    )
    expected = map(sorted, brute_force.components(keys_by_node))
    assert sorted(nodes for _, nodes in components) == sorted(expected)


@pytest.mark.parametrize(
    ("tile", "threshold"),
    [(1024, Fraction(4, 5)), (40, Fraction(4, 5)), (2, Fraction(7, 10))],
)
def test_finds_sets_meeting_jaccard_threshold(spark, tile, threshold):
    rng, sets = random.Random(tile), {}
    vocabulary = [f"w{n}" for n in range(70)]
    for base_id in range(120):
        group, words = rng.choice("aaab"), rng.sample(
            vocabulary, rng.choice([1, 4, 9, 22, 26, 52])
        )
        for variant_id in range(rng.choice([1, 2, 2, 9])):
            subset = rng.sample(
                words, rng.randint(max(1, len(words) * 3 // 4), len(words))
            )
            sets[group, f"{base_id}-{variant_id}"] = {
                *subset,
                *rng.sample(vocabulary, rng.choice([0, 1])),
            }
    similar_pairs = {
        (*a, b[1]): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in sets
        for b in sets
        if a != b
        and a[0] == b[0]
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    rows = [(*key, sorted(words)) for key, words in sets.items()]
    sets_df = create_local_df(
        spark, rows, "group_id string, set_id string, words array<string>"
    )
    matches = find_similar_sets(materialize(sets_df), threshold, tile).collect()
    actual_keys = {row[:2] for row in matches}
    expected_keys = {pair[:2] for pair in similar_pairs}
    # Groups that fit in one tile are compared exhaustively; LSH banding may miss pairs in larger ones.
    assert (
        len(sets)
        > len(actual_keys)
        >= len(expected_keys) * (1 if tile == 1024 else 1 - MISS_RATE)
    )
    assert actual_keys >= {
        pair[:2] for pair, similarity in similar_pairs.items() if similarity == 1
    }
    assert all(similar_pairs[row[:3]] == row.similarity for row in matches)


def test_lsh_comparisons_scale_linearly_for_long_descriptions(spark):
    def count_comparisons(num_sets: int) -> int:
        rng = random.Random(num_sets)
        rows = [
            ("firm", str(n), list(map(str, rng.sample(range(400), 55))))
            for n in range(num_sets)
        ]
        sets_df = create_local_df(
            spark, rows, "group_id string, set_id string, words array<string>"
        )
        sets_with_count_df = sets_df.repartition(4).withColumn(
            "group_sets", lit(num_sets)
        )
        bucket_counts_df = (
            assign_lsh_buckets(sets_with_count_df, Fraction(4, 5))
            .groupBy("bucket")
            .count()
        )
        return bucket_counts_df.selectExpr("sum(count * count)").first()[0]

    small_count = count_comparisons(4000)
    large_count = count_comparisons(8000)
    assert large_count < 2.1 * small_count and large_count < 20 * 8000


def test_nulls_violate_only_not_null_rule(spark):
    df = create_local_df(spark, [("a",), ("a",), ("",), (None,), (None,)], "x string")
    rules = [
        Rule("u", UNIQUE, "x"),
        Rule("n", NOT_NULL, "x"),
        Rule("a", ACCEPTED_VALUES, "x", "a"),
    ]
    assert set(check_rules(df, rules).collect()) == {
        ("x", UNIQUE, 1, 2, False),
        ("x", NOT_NULL, 2, 2, False),
        ("x", ACCEPTED_VALUES, 1, 1, False),
    }
    assert all(row.passed for row in check_rules(df.limit(1), rules).collect())


def test_materialize_writes_to_configured_shared_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=None
    )
    assert get_shared_dir(session) == str(tmp_path)
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_observed_counts_are_collected_during_write(spark):
    observed = ObservedCounts(spark.range(10), {"all": "true", "low": "id < 3"})
    materialize(observed.rows)
    assert observed.counts() == {"all": 10, "low": 3}


def test_concurrent_steps_complete_when_one_fails(spark):
    results = []
    with pytest.raises(InjectedFailure):
        run_concurrently(
            spark, inject_failure, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
