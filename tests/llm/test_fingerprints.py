import math
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, lit

from lagline.llm import fingerprints as prints
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_edge_case_rows,
    generate_text,
)

PARAGRAPHS = [generate_text(seed, 8) for seed in range(40)]


def evaluate(spark, *columns):
    return list(
        spark.range(1)
        .select(*(c.alias(f"c{n}") for n, c in enumerate(columns)))
        .first()
    )


def fingerprint_paragraphs(*paragraphs, lanes=prints.LANES):
    return prints.fingerprint(lit("\n".join(paragraphs)), lanes)


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    original, reordered, duplicated = evaluate(
        spark,
        fingerprint_paragraphs("a", "b"),
        fingerprint_paragraphs("", "b", "", "a"),
        fingerprint_paragraphs("a", "b", "a"),
    )
    assert original == reordered != duplicated


def test_incremental_insert_and_delete_match_full_recompute(spark):
    original = fingerprint_paragraphs(*PARAGRAPHS[:5])
    delta = lit("\n".join(PARAGRAPHS[3:5]))
    inserted, combined, expected_inserted, deleted, expected_deleted = evaluate(
        spark,
        prints.insert_paragraphs(original, delta),
        prints.combine(original, prints.fingerprint(delta)),
        fingerprint_paragraphs(*PARAGRAPHS[3:5], *PARAGRAPHS[:5]),
        prints.delete_paragraphs(original, delta),
        fingerprint_paragraphs(*PARAGRAPHS[:3]),
    )
    assert inserted == combined == expected_inserted and deleted == expected_deleted


def test_lanes_wrap_around_on_overflow(spark):
    max_lanes = array_repeat(lit(2**31 - 1), prints.LANES)
    overflowed = prints.insert_paragraphs(max_lanes, lit("a"))
    delta, wrapped, restored, hex_digest = evaluate(
        spark,
        fingerprint_paragraphs("a"),
        overflowed,
        prints.delete_paragraphs(overflowed, lit("a")),
        prints.to_hex(overflowed),
    )
    assert [lane % 2**32 for lane in wrapped] == [lane + 2**31 - 1 for lane in delta]
    assert min(wrapped) < 0 and set(restored) == {2**31 - 1}
    assert hex_digest == "".join(f"{lane % 2**32:08x}" for lane in wrapped)


@pytest.mark.parametrize("shared", [0, 5, 10, 18, 20])
def test_cosine_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    first = PARAGRAPHS[:20]
    second = PARAGRAPHS[20 - shared : 40 - shared]
    (similarity,) = evaluate(
        spark,
        prints.estimate_cosine_similarity(
            fingerprint_paragraphs(*first, lanes=1024),
            fingerprint_paragraphs(*second, lanes=1024),
        ),
    )
    assert similarity == pytest.approx(
        shared / 20, abs=3 / math.sqrt(1024) * (shared < 20)
    )


def test_empty_text_is_similar_only_to_empty_text(spark):
    null_fingerprint = prints.fingerprint(lit(None).cast("string"))
    assert evaluate(
        spark,
        prints.estimate_cosine_similarity(null_fingerprint, fingerprint_paragraphs("")),
        prints.estimate_cosine_similarity(
            null_fingerprint, fingerprint_paragraphs("a")
        ),
    ) == [1, 0]


def test_edge_case_fingerprints_match_iff_paragraphs_match(odd):
    rows = collect_and_check_passthrough(
        prints.fingerprint_documents(odd), "fingerprint"
    )
    pairs = {
        (
            frozenset(Counter(filter(None, (text or "").split("\n"))).items()),
            tuple(fingerprint),
        )
        for text, fingerprint in ((row["text"], row["fingerprint"]) for row in rows)
    }
    assert len(rows) == len(make_edge_case_rows())
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_empty_input_returns_no_rows(nothing):
    assert prints.fingerprint_documents(nothing).isEmpty()
