import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lagline.llm.arrays import lengths_to_offsets
from lagline.llm.ordinal import fit_ordinal, ordinal_loss
from lagline.llm.queries import read_corpus_table
from lagline.llm.toxicity import MAX_REPEATS, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    to_multiset,
    to_binary_array,
    collect_and_check_passthrough,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

# Synthetic placeholders for insults of toxicity grades 1, 2 and 3.
TOXIC_WORDS = ("", "zorfling", "quaxxer", "wumphead")


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def generate_graded_text(seed: int) -> str:
    return f"{generate_text(seed, random.Random(seed).randint(3, 60))} {TOXIC_WORDS[seed % 4]} {generate_text(-seed, 5)}"


@pytest.fixture(scope="module")
def model(spark):
    documents_df = create_documents_df(
        spark, make_document_rows(map(generate_graded_text, range(800)))
    )
    return fit_toxicity(
        documents_df,
        create_labels_df(spark, ((n, n % 4) for n in range(800))),
        "toxic",
        150,
    )


def test_ordinal_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 30)
    counts = rng.uniform(1, 3, 30)
    point = np.concatenate([rng.normal(0, 2, 30), [-1.0, 0.2, 1.5]])

    def loss(params):
        return ordinal_loss(params[:30], params[30:], grades, counts)

    numerical_gradient = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in np.eye(33) * 1e-6
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [0, 0.5, 1, 2, 3]
    thresholds = [0.5, 2, 4]
    features = rng.random((40_000, 5)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    chunks = [
        (np.nonzero(chunk)[1], lengths_to_offsets(chunk.sum(axis=1)))
        for chunk in np.split(features, 2)
    ]
    fitted = fit_ordinal(chunks, 5, grades, np.ones(len(grades)), penalty=1.0)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)


def test_predicts_correct_grade_for_held_out_texts(spark, model):
    texts = [generate_graded_text(seed) for seed in range(1000, 1200)]
    rows = score_toxicity(
        create_documents_df(spark, make_document_rows(texts)), model
    ).collect()
    assert all(
        row.grade == row.doc_id % 4 and abs(row.severity - row.grade) < 0.3
        for row in rows
    )
    assert all((row.toxic_probability > 0.5) == (row.grade > 0) for row in rows)


def test_detects_inflected_toxic_word_at_end_of_long_text(model):
    long_text = generate_text("long", 50_000)
    assert (
        model.predict(to_binary_array([long_text, f"{long_text} WUMPHEADS!"]))[1] > 0.5
    ).tolist() == [False, True]


def test_severity_increases_with_repeats_until_saturation(model):
    texts = [
        f"{TOXIC_WORDS[1]} " * repeats for repeats in (*range(MAX_REPEATS + 1), 1000, 1)
    ]
    *severities, saturated_severity, single_word_severity = model.predict(
        to_binary_array(texts)
    )[0]
    assert (np.diff(severities) > 0).all()
    assert (saturated_severity, single_word_severity) == pytest.approx(
        (severities[-1], severities[1])
    )


def test_held_out_accuracy_on_the_sample(spark, large_sample_dir):
    documents_df = read_corpus_table(spark, large_sample_dir)
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    is_held_out = expr("doc_id % 5 = 0")
    model = fit_toxicity(documents_df, labels_df.filter(~is_held_out))
    scored_df = score_toxicity(
        documents_df.join(labels_df.filter(is_held_out), "doc_id"), model
    )
    flag_rates = dict(
        scored_df.groupBy("toxic").agg(expr("avg(int(grade > 0))")).collect()
    )
    assert (
        model.grades.tolist() == [0, 1, 2]
        and flag_rates[1] > 0.9
        and flag_rates[0] < 0.01
    )


def test_duplicates_do_not_dominate_the_training_sample(spark):
    texts = [*map(generate_graded_text, range(200)), *[generate_graded_text(1)] * 5000]
    labels_df = create_labels_df(
        spark, ((n, int(n >= 200 or n % 4 > 0)) for n in range(len(texts)))
    )
    model = fit_toxicity(
        create_documents_df(spark, make_document_rows(texts)),
        labels_df,
        examples_per_grade=60,
    )
    assert (model.predict(to_binary_array(TOXIC_WORDS))[1] > 0.5).tolist() == [
        False,
        True,
        True,
        True,
    ]


def test_handles_edge_case_rows(spark, odd, model):
    rows = collect_and_check_passthrough(
        score_toxicity(odd, model), "severity", "toxic_probability", "grade"
    )
    min_severity = min(row["severity"] for row in rows)
    assert all(row["severity"] == min_severity for row in rows if not row["text"])
    non_toxic_rows = collect_and_check_passthrough(drop_toxic(odd, model))
    assert to_multiset(non_toxic_rows, "doc_id", "text") == to_multiset(
        make_edge_case_rows(), "doc_id", "text"
    )


def test_handles_edge_case_labels(spark, odd):
    labels = [
        (None, 1),
        (0, None),
        (999, 1),
        (1, 0),
        (1, 1),
        (3, 0),
        (3, 0),
        (12, 0),
        (15, 1),
    ]
    scored_df = score_toxicity(odd, fit_toxicity(odd, create_labels_df(spark, labels)))
    assert scored_df.filter("toxic_probability BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "given, grade", [([], 0), ([(3, 0)], 0), ([(3, 2), (4, 2)], 2)]
)
def test_fewer_than_two_grades_give_constant_predictions(spark, odd, given, grade):
    scored_df = score_toxicity(odd, fit_toxicity(odd, create_labels_df(spark, given)))
    assert scored_df.select("severity", "grade").distinct().collect() == [
        (grade, grade)
    ]


def test_empty_input_returns_no_rows(spark, nothing):
    assert score_toxicity(
        nothing, fit_toxicity(nothing, create_labels_df(spark, [(1, 1)]))
    ).isEmpty()
