from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from lagline.llm.mixing import assign_cyclic_weights, mix_sources, resample
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    make_edge_case_rows,
    tokenize,
)
from tests.support import override_spark_conf

ADDED_COLUMNS = ("size", "source_size", "target", "probability", "copies")


def create_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def reference_targets(
    sizes: dict, weights: dict, total_share: float, max_copies: float
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining_budget = total_share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def assert_matches_targets(rows, weights, total_share, max_copies):
    groups = group_by_source(rows)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in groups.items()
    }
    for source, target in reference_targets(
        sizes, weights, total_share, max_copies
    ).items():
        source_rows = groups[source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(0 <= row["copies"] <= max_copies for row in source_rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus with half its rows in one of five sources and sizes 1, 4, 9 and 400."""
    return spark.range(8000).selectExpr(
        "id AS doc_id",
        "repeat('w ', CASE WHEN id % 101 = 0 THEN 400 ELSE int(pow(id % 3 + 1, 2)) END) AS text",
        "if(id % 2 = 0, 'a', char(98 + id div 2 % 4)) AS source",
    )


@pytest.mark.parametrize("share", [0.3, 1.5, 2.5])
def test_sources_meet_their_capped_targets(spark, corpus, share):
    weights = {"a": 1.0, "b": 9.0, "c": 2.0, "d": 0.5, "e": 0.1}
    mixed_df = mix_sources(corpus, create_weights_df(spark, **weights), share, 2)
    assert_matches_targets(mixed_df.toArrow().to_pylist(), weights, share, 2)


def test_sampling_rates_match_inclusion_probabilities(spark, corpus):
    single_source_df = corpus.withColumn("source", lit("a"))
    rows = (
        mix_sources(single_source_df, create_weights_df(spark, a=1.0), 0.75)
        .toArrow()
        .to_pylist()
    )
    probability_by_size = {row["size"]: row["probability"] for row in rows}
    assert probability_by_size[400] == 1 and probability_by_size[9] == pytest.approx(
        3 * probability_by_size[1]
    )
    for size, expected in probability_by_size.items():
        sampling_rate = mean(row["copies"] for row in rows if row["size"] == size)
        assert sampling_rate == pytest.approx(expected, abs=0.03)


def test_unit_sizes_give_exact_counts_and_unweighted_sources_are_dropped(spark, corpus):
    mixed_df = resample(
        corpus,
        create_weights_df(spark, a=3.0, b=1.0, c=0.0),
        total_share=0.1,
        size=lit(1),
    )
    assert mixed_df.columns == corpus.columns
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 600, "b": 200}


def test_identical_rows_are_resampled_to_the_exact_target(spark):
    duplicates_df = spark.range(9000).selectExpr(
        "1L AS doc_id", "'x y' AS text", "'a' AS source"
    )
    assert (
        resample(
            duplicates_df, create_weights_df(spark, a=1.0), total_share=1.25
        ).count()
        == 11_250
    )


def test_texts_are_shuffled_only_if_the_sources_cannot_be_broadcast(
    spark, corpus, capsys
):
    weights_df = create_weights_df(spark, a=1.0, b=2.0)
    mixed_df = resample(corpus, weights_df, total_share=0.3)
    mixed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_rows = resample(corpus, weights_df, total_share=0.3).collect()
    assert shuffle_join_rows and sorted(shuffle_join_rows) == sorted(mixed_df.collect())


def test_handles_edge_case_rows_deterministically(odd):
    weights_df = assign_cyclic_weights(odd, (3, 1, 2))
    expected_weights = {"": 3, "a": 1, "b": 2, "é": 3, None: 1}
    assert dict(weights_df.collect()) == expected_weights
    rows = collect_and_check_passthrough(
        mix_sources(odd, weights_df, 1.5), *ADDED_COLUMNS
    )
    assert to_multiset(rows, "doc_id", "text") == to_multiset(
        make_edge_case_rows(), "doc_id", "text"
    )
    assert all(row["size"] == len(tokenize(row["text"])) for row in rows)
    assert_matches_targets(rows, expected_weights, 1.5, 2)
    rerun_rows = collect_and_check_passthrough(
        resample(odd.repartition(5), weights_df, total_share=1.5)
    )
    sampled_rows = [row for row in rows for _ in range(row["copies"])]
    assert to_multiset(rerun_rows, "doc_id", "text") == to_multiset(
        sampled_rows, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(nothing):
    assert mix_sources(nothing, assign_cyclic_weights(nothing, (1,))).isEmpty()
