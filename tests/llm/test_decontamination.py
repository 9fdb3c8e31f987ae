import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm.decontamination import drop_contaminated, find_benchmark_passages
from lagline.llm.wu_manber import WuManber
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    find_true_spans,
    tokenize,
)

ADDED_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids")
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PASSAGE = generate_text("passage", 60).split()
BENCHMARK_ITEMS = [
    (10, " ".join(PASSAGE[5:30])),
    (9, ", ".join(PASSAGE[20:31]).upper()),
    (9, " ".join(PASSAGE[50:])),
    (8, " ".join(PASSAGE[35:44]) + " other words follow"),
    *[(7, "One!")] * 2,
    (6, "ab ab ab"),
    (5, "ÉCOLE 日本語"),
    (4, "école 日本語"),
    (None, "12 34"),
    (3, None),
    (2, " ?! "),
    (1, generate_text("long", 60_000)[-200:]),
]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_overlap_search(row: dict, items: list) -> dict:
    words = tokenize(row["text"], WORD_PATTERN)
    ids_by_ngram = {}
    for item_id, text in items:
        item_words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ids_by_ngram.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    hit_mask = [False] * len(words)
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                hit_mask[start : start + length], matched_ids = [
                    True
                ] * length, matched_ids | ids
    return {
        **row,
        **dict(
            zip(
                ADDED_COLUMNS,
                (
                    len(words),
                    sum(hit_mask),
                    find_true_spans(hit_mask),
                    sorted(matched_ids - {None}),
                ),
            )
        ),
    }


@settings(deadline=None, database=None)
@given(st.integers(1, 6), st.integers(0, 900), st.integers(0, 10**6))
def test_wu_manber_finds_all_occurrences(pattern_length, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 3, (5, pattern_length)), axis=0)
    text = rng.integers(-1, 3, text_length)
    expected = [
        (start, pattern_index)
        for start in range(text_length)
        for pattern_index, pattern in enumerate(patterns.tolist())
        if text[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_skips_most_positions(monkeypatch):
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (200, 10)))
    visited = []
    original_slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda tokens, positions: visited.extend(positions)
        or original_slots(tokens, positions),
    )
    matcher.stops(rng.integers(0, 5000, 100_000))
    assert len(visited) < 100_000 / 8


@pytest.mark.parametrize("portion_bytes", [1 << 20, 300])
def test_matches_reference_on_edge_cases(spark, odd, portion_bytes):
    result = find_benchmark_passages(
        odd, create_benchmark_df(spark, BENCHMARK_ITEMS), portion_bytes=portion_bytes
    )
    expected = [
        reference_overlap_search(row, BENCHMARK_ITEMS) for row in make_edge_case_rows()
    ]
    assert {item for row in expected for item in row["item_ids"]} == {1, 5, 6, 7, 9, 10}
    assert to_multiset(
        collect_and_check_passthrough(result, *ADDED_COLUMNS), "doc_id", *ADDED_COLUMNS
    ) == to_multiset(expected, "doc_id", *ADDED_COLUMNS)


def test_drops_contaminated_documents(spark, odd):
    expected = [
        row
        for row in make_edge_case_rows()
        if not reference_overlap_search(row, BENCHMARK_ITEMS)["n_hit"]
    ]
    actual = collect_and_check_passthrough(
        drop_contaminated(odd, create_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        expected, "doc_id", "text"
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    rows = make_document_rows([" ".join(PASSAGE[5:11]), " ".join(PASSAGE[11:17])])
    documents = create_documents_df(spark, rows, 1).orderBy("doc_id")
    assert (
        drop_contaminated(
            documents, create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 2
    )


def test_supports_string_item_ids(spark):
    benchmark = spark.createDataFrame(
        [("b/1", "x y"), ("a/2", "y")], "item_id string, text string"
    )
    result = find_benchmark_passages(
        create_documents_df(spark, make_document_rows(["w x y"])), benchmark
    )
    assert result.select("n_hit", "item_ids").collect() == [(2, ["a/2", "b/1"])]


def test_handles_empty_inputs(spark, odd, nothing):
    assert drop_contaminated(odd, create_benchmark_df(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert find_benchmark_passages(
        nothing, create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
