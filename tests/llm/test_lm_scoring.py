import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from lagline.llm.attention import Architecture, AttentionModel, Trainer
from lagline.llm.lm_scoring import score_with_attention
from tests.llm.corpus import (
    to_multiset,
    collect_and_check_passthrough,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    tokenize,
)

ADDED_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "n_subwords",
)
TINY_ARCHITECTURE = Architecture(width=4, components=2, stride=4, overlap=3)


@pytest.fixture
def model():
    initial_model = AttentionModel.initial(np.arange(7), TINY_ARCHITECTURE, seed=0)
    return AttentionModel(7, TINY_ARCHITECTURE, initial_model.vector.astype(np.float64))


def build_windows(model, *sequences):
    return model.windows(
        np.concatenate(sequences).astype(np.int32), np.cumsum([0, *map(len, sequences)])
    )


def log_probability(model, *sequences) -> float:
    windows = build_windows(model, *sequences)
    return model.log_probabilities(windows.stream, windows.starts).sum()


def reference_log_probability(model, tokens) -> float:
    params, total = model.parts(model.vector), 0
    emission = np.exp(params["emission"]) / np.exp(params["emission"][1:]).sum(axis=0)
    padded = [0] * (TINY_ARCHITECTURE.overlap + 1) + list(tokens)
    for position, target in enumerate(tokens):
        embeddings = params["embedding"][
            padded[
                position
                - position % TINY_ARCHITECTURE.stride : position
                + TINY_ARCHITECTURE.overlap
                + 1
            ]
        ]
        attention = np.exp(
            4 * np.arcsinh(embeddings @ (embeddings[-1] @ params["query"]) / 4)
        )
        attention *= np.exp(params["distance"][: len(embeddings)][::-1])
        context = attention @ embeddings / attention.sum()
        gates = np.exp(
            4
            * np.arcsinh(
                (embeddings[-1] @ params["own"] + context @ params["value"]) / 4
            )
        )
        total += math.log(gates @ emission[target] / gates.sum())
    return total


def test_batched_windows_score_each_token_once_from_its_preceding_context(model):
    sequences = [
        np.random.default_rng(n).integers(1, 7, n) for n in (1, 3, 4, 5, 8, 1500)
    ]
    expected = sum(reference_log_probability(model, tokens) for tokens in sequences)
    assert log_probability(model, *sequences) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("length", [1, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(model, length):
    prefix = [1 + position % 5 for position in range(length)]
    log_probs = [
        log_probability(model, [*prefix, token]) - log_probability(model, prefix)
        for token in range(1, 7)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_log_probability_gradient_matches_finite_differences(model):
    sequences = [3, 1, 4, 1, 5, 6, 2, 6, 5, 3], [2, 2]
    perturbations = np.eye(len(model.vector)) * 1e-6
    log_probs_plus, log_probs_minus = (
        [
            log_probability(
                AttentionModel(7, TINY_ARCHITECTURE, model.vector + step), *sequences
            )
            for step in steps
        ]
        for steps in (perturbations, -perturbations)
    )
    gradient = model.gradient(*build_windows(model, *sequences)[:2])
    assert gradient == pytest.approx(
        np.subtract(log_probs_plus, log_probs_minus) / 2e-6, abs=1e-6
    )


def test_attention_learns_dependencies_beyond_the_last_token():
    # In each "key 5 answer" triple, only the key two positions back predicts the answer.
    keys = np.random.default_rng(0).integers(1, 5, 4000)
    tokens = np.column_stack([keys, np.full(4000, 5), keys + 5]).ravel()

    def compute_held_out_loss(seed: int) -> float:
        trainer = Trainer(
            AttentionModel.initial(np.bincount(tokens), Architecture(), seed), 0.03
        )
        windows = build_windows(trainer.model, tokens[:9000])
        for step in range(300):
            trainer.step(windows.stream, windows.starts[step % 8 :: 8])
        return -log_probability(trainer.model, tokens[9000:]) / 1000

    # A model this small can get stuck in a local optimum, so take the best of several seeds.
    # Conditioning on the last token alone would give a loss of 2 log 4.
    assert min(map(compute_held_out_loss, range(5))) == pytest.approx(
        math.log(4), rel=0.03
    )


def test_held_out_sentences_score_higher_than_shuffled_versions(spark):
    rng = random.Random(0)
    word_classes = ("the a", "red old big", "dog cat man", "sees likes", "it us")
    texts = [
        " ".join(rng.choice(word_class.split()) for word_class in word_classes * 8)
        for _ in range(220)
    ]
    texts += [" ".join(rng.sample(text.split(), 40)) for text in texts[200:]]
    scored_df = score_with_attention(
        create_documents_df(spark, make_document_rows(texts)), expr("doc_id < 200")
    )
    rows = scored_df.orderBy("doc_id").collect()
    for sentence, shuffled in zip(rows[200:220], rows[220:]):
        assert sentence.base_score == pytest.approx(shuffled.base_score)
        assert shuffled.score < sentence.base_score < sentence.score < 0


def test_handles_edge_case_rows(odd, tokenizer):
    input_df = odd.withColumn("copy", col("text"))
    result_df = score_with_attention(input_df, expr("doc_id % 2 = 0"), block_bytes=2000)
    rows = collect_and_check_passthrough(result_df, *ADDED_COLUMNS)
    train_rows = [
        row
        for row in make_edge_case_rows()
        if row["doc_id"] is not None and row["doc_id"] % 2 == 0
    ]
    counts = Counter(
        word for row in train_rows for word in [*tokenize(row["text"]), None]
    )
    assert to_multiset(rows, "doc_id", "copy") == to_multiset(
        make_edge_case_rows(), "doc_id", "text"
    )
    scores = {}
    for row in rows:
        words = tokenize(row["copy"])
        frequencies = [counts[word] for word in [*words, None]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        expected = [
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            base_score,
        ]
        assert [row[name] for name in ADDED_COLUMNS[:4]] == pytest.approx(
            expected, rel=1e-10
        )
        num_subwords = sum(
            n * len(tokenizer.encode(f" {word}")) for word, n in Counter(words).items()
        )
        assert row["n_subwords"] == num_subwords + 1 and -math.inf < row["score"] < 0
        assert scores.setdefault(tuple(words), row["score"]) == pytest.approx(
            row["score"]
        )


def test_empty_training_set_gives_uniform_subword_distribution(spark, nothing):
    (row,) = score_with_attention(
        create_documents_df(spark, make_document_rows(["a b"])), lit(False)
    ).collect()
    assert row[-6:] == pytest.approx((3, 0, 0, 0, -3 * math.log10(50_258), 3))
    assert score_with_attention(nothing, lit(True)).isEmpty()
