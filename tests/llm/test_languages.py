import numpy as np
import pytest
from pyspark.sql.functions import array, explode, lit, unhex

from lagline.llm.languages import fit_language_model, fit_mixtures, identify_languages
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# Syllables for each synthetic language; the first two languages partly overlap.
SYLLABLES = {
    "aa": "ba ko ri ne su ta",
    "bb": "ba ko shi wen tul ar",
    "cc": "да ло ми ску рь ят",
}


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_language_text(lang, seed, 80), "lang": lang}
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return fit_language_model(
        create_documents_df(spark, [*rows, {"text": "unlabelled"}, {"lang": "aa"}])
    )


def predict_languages(spark, model, texts):
    return (
        identify_languages(create_documents_df(spark, make_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_em_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 500), np.float32) ** np.array(
        [[4], [8]]
    )
    language_mask = np.ones((2, 1), bool)
    proportions, log_likelihoods = fit_mixtures(
        likelihoods, np.array([0, 500]), np.array([0]), language_mask
    )
    grid = {p: np.log([p, 1 - p] @ likelihoods).sum() for p in np.linspace(0, 1, 201)}
    assert proportions[0, 0] == pytest.approx(max(grid, key=grid.get), abs=0.01)
    assert log_likelihoods[0] == pytest.approx(max(grid.values()), abs=0.05)


def test_detects_languages_and_proportions_in_mixed_texts(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 100, "bb": 60, "aa": 40},
        {"cc": 3},
    ]
    texts = [
        " ".join(generate_language_text(lang, 99, n) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    for mixture, row in zip(mixtures, predict_languages(spark, model, texts)):
        assert [entry.lang for entry in row.languages] == list(mixture)
        expected = [num_words / sum(mixture.values()) for num_words in mixture.values()]
        assert [entry.share for entry in row.languages] == pytest.approx(
            expected, abs=0.05
        )
        assert (row.lang_pred, row.score) == pytest.approx(
            tuple(row.languages[0]), abs=0.01
        )


def test_single_loanword_does_not_add_a_second_language(spark, model):
    text = (
        f"{generate_language_text('aa', 99, 100)} {generate_language_text('cc', 99, 1)}"
    )
    loanword_row, uppercase_row = predict_languages(
        spark, model, [text, generate_language_text("cc", 98, 9).upper()]
    )
    assert loanword_row.languages == [("aa", 1.0)] and uppercase_row.languages == [
        ("cc", 1.0)
    ]


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    text = f"{generate_language_text('aa', 99, 20_000)} {generate_language_text('bb', 99, 30_000)}"
    (row,) = predict_languages(spark, model, [text])
    assert row.lang_pred == "bb" and row.score == pytest.approx(0.6, abs=0.02)


def test_handles_edge_case_rows(odd):
    result_df = identify_languages(odd, fit_language_model(odd))
    rows = collect_and_check_passthrough(result_df, "lang_pred", "score", "languages")
    assert to_multiset(rows, "doc_id", "text") == to_multiset(
        make_edge_case_rows(), "doc_id", "text"
    )
    assert len(to_multiset(rows, "text", "lang_pred", "score")) == len(
        to_multiset(rows, "text")
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (("xx", "yy") if has_letter else ("und",))
        assert (
            0 < row["score"] <= 1
            if has_letter
            else (row["score"], row["languages"]) == (0, [])
        )


def test_symbols_and_invalid_utf8_are_undetermined(spark, model):
    # The second text is deliberately invalid UTF-8.
    texts = array(lit("😀 — ①"), unhex(lit("ff20c3")).cast("string"))
    documents_df = spark.range(1).select(explode(texts).alias("text"))
    assert (
        identify_languages(documents_df, model).select("lang_pred").collect()
        == [("und",)] * 2
    )


def test_empty_training_set_predicts_undetermined(odd, nothing):
    model = fit_language_model(nothing)
    predictions_df = identify_languages(odd, model).select("lang_pred", "score")
    assert predictions_df.distinct().collect() == [("und", 0)]
    assert identify_languages(nothing, model).isEmpty()
