import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagline.llm.radix_sort import sort_suffixes
from lagline.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    reference_span_removal,
    generate_text,
    perturb_text,
)

ADDED_COLUMNS = ("n_bytes", "removed_spans", "kept")


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=400).map(bytes), st.integers(1, 30)
)
def test_suffixes_are_sorted_and_grouped_by_prefix(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts[order]]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert is_group_start.tolist() == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 500, "common_runs": 2}])
def test_handles_edge_case_rows(odd, options):
    rows = collect_and_check_passthrough(
        remove_repeated_spans(odd, **options), *ADDED_COLUMNS
    )
    expected = reference_span_removal(make_edge_case_rows(), 50)
    assert to_multiset(rows, "doc_id", "source", *ADDED_COLUMNS) == to_multiset(
        expected, "doc_id", "source", *ADDED_COLUMNS
    )


@pytest.mark.parametrize(
    "window, common_runs", [(1, 9), (7, 3), (17, 999), (50, 4), (50, 999)]
)
def test_overlapping_spans_of_varying_length_match_reference(
    spark, window, common_runs
):
    rng = random.Random(window)
    source = generate_text("source", 400)
    line = generate_text("line", 12)
    texts = []
    for seed in range(120):
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + rng.choice([window - 1, window, window + 1, 200])
        ]
        texts.append(
            f"{generate_text(seed, seed % 9)}{excerpt}{line * (seed % 3)}{generate_text(-seed, seed % 4)}"
        )
    texts += [perturb_text(source, seed, 5) for seed in range(10)] + [
        source[:window]
    ] * 3
    rng.shuffle(texts)
    result_df = remove_repeated_spans(
        create_documents_df(spark, make_document_rows(texts)), window, 4000, common_runs
    )
    expected = reference_span_removal(make_document_rows(texts), window)
    assert to_multiset(
        result_df.toArrow().to_pylist(), "doc_id", *ADDED_COLUMNS
    ) == to_multiset(expected, "doc_id", *ADDED_COLUMNS)


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = generate_text(0, 30)[:80]
    documents_df = create_documents_df(
        spark, make_document_rows([full_text[:40], full_text[40:], full_text]), 1
    ).orderBy("doc_id")
    assert (
        remove_repeated_spans(documents_df).filter("size(removed_spans) > 0").isEmpty()
    )


def test_empty_input_returns_no_rows(nothing):
    assert remove_repeated_spans(nothing).isEmpty()
