"""Score document toxicity using ordinal regression on word and word-stem features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from lagline.llm.arrays import (
    GOLDEN_GAMMA,
    from_lists,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    segment_sums,
    span_hashes,
    to_lists,
)
from lagline.llm.frames import wrap_row, with_text_columns
from lagline.llm.ordinal import exceedance_probabilities, fit_ordinal
from lagline.llm.texts import NOT_ALPHANUMERIC, flatten, split_words
from lagline.operators.execution import materialize_lookup, materialize
from lagline.operators.grouping import union_by_name

EXAMPLES_PER_GRADE = 6000
MAX_GRADES = 16

# Word prefixes of these byte lengths are also features, so unseen inflections of known words match.
STEM_BYTES = (4, 5, 6, 8)

# Term frequency cap. A repeated insult scores higher than a single one, but a weakly toxic word
# must not flag a text just because the text is long.
MAX_REPEATS = 3

# A cue is a feature that occurs in at least this many toxic examples and almost no clean ones.
_MIN_CUE_EXAMPLES = 3
_MIN_CUE_PRECISION = 0.95
_EXAMPLE_BATCH_SIZE = 500


def _extract_word_features(
    texts: pa.Array,
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return feature hashes per distinct word, each word's index into them, and text offsets."""
    words, offsets = split_words(texts, NOT_ALPHANUMERIC)
    encoded_words = words.dictionary_encode()
    data, byte_offsets = flatten(encoded_words.dictionary)
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    word_hashes = span_hashes(data, starts, lengths)
    stem_hashes = (
        mix64(span_hashes(data, starts, np.minimum(lengths, n)) + GOLDEN_GAMMA)
        for n in STEM_BYTES
    )
    is_long_enough = lengths[:, None] >= (0, *STEM_BYTES)
    hashes = np.column_stack([word_hashes, *stem_hashes]).astype(np.int32)[
        is_long_enough
    ]
    features = to_lists(hashes, lengths_to_offsets(is_long_enough.sum(axis=1)))
    return features, encoded_words.indices.to_numpy(), offsets


def _cap_feature_counts(
    features: pa.ListArray, word_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted features, capped at `MAX_REPEATS` occurrences each, and offsets."""
    values, word_offsets = from_lists(features.take(word_indices))
    text_offsets = word_offsets[offsets]
    keys = np.sort(segment_ids(np.diff(text_offsets)) << 32 | values.astype(np.uint32))
    mask = np.ones(len(keys), bool)
    mask[MAX_REPEATS:] = keys[MAX_REPEATS:] != keys[:-MAX_REPEATS]
    return keys[mask].astype(np.int32), lengths_to_offsets(
        segment_sums(mask, text_offsets, np.int64)
    )


def extract_text_features(texts: pa.Array) -> list[pa.ListArray]:
    """Return a single column of feature hashes per text, each repeated up to `MAX_REPEATS` times."""
    return [to_lists(*_cap_feature_counts(*_extract_word_features(texts)))]


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model: weighted features, ascending grades and thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the expected grade, P(grade > 0) and median grade for each text."""
        features, word_indices, offsets = _extract_word_features(texts)
        hashes, hash_offsets = from_lists(features)
        indices = pc.index_in(hashes, pa.array(self.features)).fill_null(-1).to_numpy()
        matches = np.flatnonzero(indices >= 0)
        known_features = to_lists(
            indices[matches], np.searchsorted(matches, hash_offsets)
        )
        text_features, text_offsets = _cap_feature_counts(
            known_features, word_indices, offsets
        )
        scores = segment_sums(self.weights[text_features], text_offsets)

        exceedance_probs = exceedance_probabilities(scores, self.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
        median = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        return [
            grade_probs @ self.grades,
            grade_probs @ (self.grades > 0),
            median.astype(np.int32),
        ]


def _sample_by_grade(
    documents: DataFrame, labels: DataFrame, grade: str, max_per_grade: int
) -> tuple:
    """Return a stratified sample of up to `max_per_grade` texts per grade, and each grade's total."""
    grades_df = (
        labels.select("doc_id", col(grade).cast("int").alias("grade"))
        .dropna()
        .distinct()
    )
    texts = documents.select("doc_id", "text", xxhash64("text").alias("draw"))
    by_text_hash = (
        texts.drop("text").distinct().join(grades_df, "doc_id").groupBy("draw")
    )
    labelled_df = materialize(by_text_hash.agg(F.max("grade").alias("grade")))
    grade_counts = dict(labelled_df.groupBy("grade").count().take(MAX_GRADES + 1))
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"'{grade}' has more than {MAX_GRADES} grades")
    strata = (
        labelled_df.filter(col("grade") == value) for value in grade_counts or [0]
    )
    sample_df = materialize_lookup(
        union_by_name(*(df.orderBy("draw").limit(max_per_grade) for df in strata))
    )
    examples = texts.join(sample_df, "draw").dropDuplicates(["draw"])
    features_df = with_text_columns(
        examples, extract_text_features, "features array<int>"
    )
    return features_df.select("grade", "features").toArrow(), grade_counts


def _index_features(examples: pa.Table, min_grade: int) -> tuple[np.ndarray, list]:
    """Build a feature vocabulary from examples above `min_grade` and encode all examples with it.

    Any other feature could only get a negative weight, which the model doesn't allow.
    """
    batches = examples.to_batches(_EXAMPLE_BATCH_SIZE)
    candidates = (
        batch["features"].filter(pc.greater(batch["grade"], min_grade))
        for batch in batches
    )
    features = np.concatenate(
        [np.zeros(1, np.int32), *(from_lists(lists)[0] for lists in candidates)]
    )
    features.sort()
    features = features[run_start_mask(features)]
    chunks = []
    for batch in batches:
        hashes, offsets = from_lists(batch["features"])
        indices = (np.searchsorted(features, hashes, "right") - 1).astype(np.int32)
        is_known = features[indices] == hashes
        chunks.append(
            (
                indices[is_known],
                lengths_to_offsets(segment_sums(is_known, offsets, np.int64)),
            )
        )
    return features, chunks


def _infer_severity_grades(
    chunks: list, n_features: int, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Derive grades from binary labels: 2 for toxic examples above their median cue count, else 1.

    Clean examples keep grade 0.
    """

    def compute_doc_freq(weights: np.ndarray) -> np.ndarray:
        weights_by_chunk = np.split(
            weights, np.cumsum([len(offsets) - 1 for _, offsets in chunks])
        )
        totals = np.zeros(n_features)
        for chunk_weights, (features, offsets) in zip(weights_by_chunk, chunks):
            rows = segment_ids(np.diff(offsets))
            totals += np.bincount(
                features,
                chunk_weights[rows] * run_start_mask(rows, features),
                n_features,
            )
        return totals

    is_cue = compute_doc_freq(is_toxic) >= _MIN_CUE_EXAMPLES
    is_cue &= compute_doc_freq(
        is_toxic * sample_weights
    ) >= _MIN_CUE_PRECISION * compute_doc_freq(sample_weights)
    cue_counts = np.concatenate(
        [
            segment_sums(is_cue[indices], offsets, np.int64)
            for indices, offsets in chunks
        ]
    )
    return is_toxic * (1 + (cue_counts > np.median(cue_counts[is_toxic > 0])))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    examples_per_grade: int = EXAMPLES_PER_GRADE,
    penalty: float = 1.0,
    split_toxic: bool = True,
) -> ToxicityModel:
    """Fit a model on documents whose `doc_id` has an integer `grade` in `labels` (0 means clean).

    Training uses at most `examples_per_grade` full texts per grade, sampled by hash and weighted
    to represent the whole grade. Binary labels carry no severity, so `split_toxic` grades their
    toxic examples as 1 or 2 by the number of cues (features that clean examples lack).

    Texts are deduplicated, keeping the highest label, so duplicates can't dominate the sample.
    Null grades and labels with no matching document are ignored. If there is only one grade, the
    model always predicts it; if there are none, it predicts 0.
    """
    examples, grade_counts = _sample_by_grade(
        documents, labels, grade, examples_per_grade
    )
    if len(grade_counts) < 2:
        empty = np.zeros(0)
        return ToxicityModel(
            empty.astype(np.int32), empty, np.array(list(grade_counts) or [0]), empty
        )
    targets = examples["grade"].to_numpy()
    grades, ranks, sample_counts = np.unique(
        targets, return_inverse=True, return_counts=True
    )
    sample_weights = (
        np.array([grade_counts[value] for value in grades]) / sample_counts
    )[ranks]
    sample_weights /= sample_weights.min()
    features, chunks = _index_features(examples, grades[0])
    if split_toxic and grades.tolist() == [0, 1]:
        targets = _infer_severity_grades(chunks, len(features), targets, sample_weights)
        grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_ordinal(
        chunks, len(features), ranks, sample_weights, penalty
    )
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], grades, thresholds
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `severity` (expected grade), `toxic_probability` and `grade` (median grade) columns.

    Existing columns with those names are replaced. Each word counts up to `MAX_REPEATS` times, and
    adding clean text never lowers a score. Null or empty texts get the lowest possible scores,
    duplicate rows get identical scores, and empty input produces empty output. The size of the
    broadcast model is bounded by the capped training sample.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "severity double, toxic_probability double, grade int"
    return with_text_columns(
        documents, lambda texts: broadcast_model.value.predict(texts), schema
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_probability: float = 0.5
) -> DataFrame:
    """Drop documents whose toxic probability exceeds `max_probability`; others are unchanged."""
    scored_df = score_toxicity(documents.select(wrap_row(), "text"), model)
    return scored_df.filter(col("toxic_probability") <= max_probability).select("row.*")
