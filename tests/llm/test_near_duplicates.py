import random
from fractions import Fraction

import numpy as np
import pytest

from lagline.llm import near_duplicates
from lagline.llm.adaptive_prefix import choose_matches
from lagline.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    all_links,
    to_multiset,
    collect_and_check_passthrough,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    reference_components,
    generate_text,
    perturb_text,
    get_shingles,
)

ADDED_COLUMNS = ("n_shingles", "component_id")
SMALL_PARTITION_OPTIONS = {"block_bytes": 5000, "cell_shingles": 400}


def make_near_duplicate_rows() -> list[dict]:
    """Build clusters and a chain of borderline near-duplicates, plus boilerplate and short texts."""
    rng = random.Random(0)
    boilerplate = generate_text("stock", 40)
    chain = [generate_text("chain", 70)]
    for step in range(30):
        chain.append(perturb_text(chain[-1], step, 1))
    clusters = [
        perturb_text(generate_text(n % 4, 30 + n % 4 * 40), n, rng.randint(0, 3))
        for n in range(160)
    ]
    boilerplate_texts = [
        f"{generate_text(-n, rng.randint(1, 9))} {boilerplate}" for n in range(1, 60)
    ]
    short_texts = [
        " ".join(rng.choices("xyz", k=rng.randint(1, 12))) for _ in range(80)
    ]
    texts = [
        *chain,
        *clusters,
        *boilerplate_texts,
        *short_texts,
        *(boilerplate[: 5 * n] for n in range(20, 50)),
    ]
    rng.shuffle(texts)
    return make_document_rows(texts)


def test_adaptive_prefix_extends_only_while_cost_is_low():
    threshold = Fraction(4, 5)
    rare_frequencies = [2] * 21
    assert choose_matches(np.array(rare_frequencies + [2] * 79), threshold) == 8
    assert (
        choose_matches(np.array(rare_frequencies + [2] * 2 + [9000] * 77), threshold)
        == 3
    )
    assert choose_matches(np.array(rare_frequencies + [9000] * 79), threshold) == 1
    assert choose_matches(np.array([2, 2]), threshold) <= 2


@pytest.mark.parametrize(
    "width, percent, parts",
    [
        (4, 85, {}),
        (5, 80, SMALL_PARTITION_OPTIONS),
        (2, 50, SMALL_PARTITION_OPTIONS),
        (1, 100, {}),
    ],
)
def test_groups_match_all_pairs_reference(spark, width, percent, parts):
    rows = make_near_duplicate_rows()
    options = {"shingle_words": width, "threshold": percent / 100, **parts}
    actual = (
        group_near_duplicates(create_documents_df(spark, rows), **options)
        .toArrow()
        .to_pylist()
    )
    expected = reference_components(rows, width, percent)
    assert to_multiset(actual, "doc_id", *ADDED_COLUMNS) == to_multiset(
        expected, "doc_id", *ADDED_COLUMNS
    )


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    rows = make_near_duplicate_rows()
    classes_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, rows), shingle_words=3, **SMALL_PARTITION_OPTIONS
    )
    shingle_sets = [get_shingles(row["text"], 3) for row in rows]
    representative_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    assert sorted(classes_df.collect()) == list(enumerate(representative_ids))
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in all_links(shingle_sets, 80).items()
        if {*pair} <= {*representative_ids}
    ]
    assert sorted(pairs_df.collect()) == expected_pairs


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(40)]
    texts = [words[:20], words[:17], words[20:], words[20:36]]
    grouped_df = group_near_duplicates(
        create_documents_df(spark, make_document_rows(map(" ".join, texts))),
        shingle_words=1,
        threshold=0.85,
    )
    assert [row.component_id for row in grouped_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
    ]


def test_large_duplicate_clusters_skip_pairwise_comparison(spark, monkeypatch):
    visit_counts = []
    original_visits = near_duplicates._SimilaritySelfJoin._visits

    def spy_on_visits(join, sets_df):
        visits_df = original_visits(join, sets_df)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(near_duplicates._SimilaritySelfJoin, "_visits", spy_on_visits)
    original = generate_text("original", 90)
    texts = [
        original,
        *(perturb_text(original, n, 1) for n in range(3000)),
        *[generate_text(1, 50)] * 3000,
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, make_document_rows(texts)), cell_shingles=5000
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        3001,
    ] and visit_counts == [0]


def test_handles_edge_case_rows(odd):
    rows = collect_and_check_passthrough(group_near_duplicates(odd), *ADDED_COLUMNS)
    expected = reference_components(make_edge_case_rows(), 5, 80)
    assert to_multiset(rows, "doc_id", "text", *ADDED_COLUMNS) == to_multiset(
        expected, "doc_id", "text", *ADDED_COLUMNS
    )


def test_deduplicates_edge_case_rows_to_one_per_group(odd):
    representatives = [
        r
        for r in reference_components(make_edge_case_rows(), 5, 80)
        if r["doc_id"] == r["component_id"]
    ]
    actual = to_multiset(
        collect_and_check_passthrough(drop_near_duplicates(odd)), "doc_id", "text"
    )
    assert actual == dict.fromkeys(to_multiset(representatives, "doc_id", "text"), 1)


def test_empty_input_returns_no_rows(nothing):
    assert group_near_duplicates(nothing).isEmpty()
