"""Identify the languages in each document and estimate their proportions.

Each language has a byte n-gram model, trained on all its labelled text, that assigns a likelihood
to every word. A document is modelled as a mixture in which each word comes from one language.
Expectation-maximisation (EM) estimates the proportions, and a language is selected only if it
raises the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from lagline.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    to_lists,
)
from lagline.llm.frames import sum_over_partitions, text_slices, with_text_columns
from lagline.llm.texts import flatten, split_words, text_bytes

UNDETERMINED = "und"
ORDER = 3
TABLE_BITS = 18

# The model is broadcast, and takes a megabyte per language.
MAX_LANGUAGES = 256

# Log-likelihood gain required to add a language, in nats per log(word count).
PENALTY = 3.0

_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_BACKOFF = 8.0
# Floor on a word's likelihood relative to its best language, to allow for names and loanwords.
_LOANWORD_ODDS = 1e-3
_TOLERANCE = 0.01
_COUNT_BATCH_BYTES = 4 << 20
# Bytes of text scored per batch, multiplied by the number of languages.
_LIKELIHOOD_BATCH_BYTES = 8 << 20


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the texts as flattened word ids, and each text's offset."""
    words, offsets = split_words(texts, _NOT_LETTERS)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the word offsets.

    Words are lowercased and wrapped in boundary markers. N-grams never cross a word boundary.
    """
    padded = pc.binary_join_element_wise(
        "<", pc.utf8_lower(words.view(pa.string())), ">", ""
    )
    data, offsets = flatten(padded)
    windows = sliding_uint64(data)
    ends = np.arange(1, len(data) + 1)
    positions = concat_ranges(1, np.diff(offsets))
    buckets = []
    for order in range(1, ORDER + 1):
        lengths = np.minimum(positions, order)
        ngrams = windows[ends - lengths] & BYTE_MASKS[lengths] | np.uint64(
            order << 8 * ORDER
        )
        buckets.append(
            (ngrams * GOLDEN_GAMMA >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        )
    return buckets, offsets


def fit_mixtures(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    text_ids: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a mixture of the allowed languages to each text by EM; return shares and log-likelihoods.

    `likelihoods` has a row per language and a column per word; `allowed` has a column per text.
    Each text is iterated until it converges, independently of the rest of the batch.
    """
    shares = allowed / allowed.sum(axis=0)
    log_liks = np.full(len(text_ids), -np.inf)
    active = np.arange(len(text_ids))
    sizes = np.diff(offsets)[text_ids]
    likelihoods = likelihoods.take(concat_ranges(offsets[text_ids], sizes), axis=1)
    while len(active):
        active_offsets = lengths_to_offsets(sizes)
        joint = np.repeat(shares[:, active].astype(np.float32), sizes, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint /= marginal
        new_log_liks = segment_sums(np.log(marginal), active_offsets, np.float64)
        is_improving = new_log_liks - log_liks[active] > _TOLERANCE
        log_liks[active], shares[:, active] = (
            new_log_liks,
            segment_sums(joint, active_offsets) / sizes,
        )
        if not is_improving.all():
            likelihoods = likelihoods.compress(np.repeat(is_improving, sizes), axis=1)
            active = active[is_improving]
            sizes = sizes[is_improving]
    return shares / shares.sum(axis=0), log_liks


def select_languages(
    likelihoods: np.ndarray,
    offsets: np.ndarray,
    mono_log_liks: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily select languages; return a share per language and text, zero if not selected.

    Selection starts from the best monolingual log-likelihood in `mono_log_liks`. Other languages
    are tried by descending share in the full mixture, whose log-likelihood bounds any subset's.
    """
    sizes = np.diff(offsets)
    shares = (
        np.arange(len(mono_log_liks))[:, None] == mono_log_liks.argmax(axis=0)
    ).astype(float)
    log_liks = mono_log_liks.max(axis=0)
    min_gains = penalty * np.log(np.maximum(sizes, 2))
    active = np.flatnonzero(sizes)
    all_allowed = np.ones((len(mono_log_liks), len(active)), bool)
    priority, upper_bound = fit_mixtures(likelihoods, offsets, active, all_allowed)
    priority[shares[:, active] > 0] = -1
    for _ in range(len(mono_log_liks) - 1):
        can_gain = upper_bound - log_liks[active] > min_gains[active]
        active = active[can_gain]
        priority = priority[:, can_gain]
        upper_bound = upper_bound[can_gain]
        candidate = np.arange(len(mono_log_liks))[:, None] == priority.argmax(axis=0)
        priority[candidate] = -1
        new_shares, new_log_liks = fit_mixtures(
            likelihoods, offsets, active, candidate | (shares[:, active] > 0)
        )
        accepted = new_log_liks - log_liks[active] > min_gains[active]
        shares[:, active[accepted]], log_liks[active[accepted]] = (
            new_shares[:, accepted],
            new_log_liks[accepted],
        )
    return shares


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram `counts`, with a column per language, and byte `totals` per language."""

    languages: list[str]
    counts: np.ndarray
    totals: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        buckets, offsets = _hash_ngrams(words)
        counts = [self.counts.take(order_buckets, axis=0) for order_buckets in buckets]
        probs = (counts[0] + 1) / (self.totals + 256)
        for context_counts, ngram_counts in zip(counts, counts[1:]):
            probs[1:] = (ngram_counts[1:] + _BACKOFF * probs[1:]) / (
                context_counts[:-1] + _BACKOFF
            )
        probs[offsets[:-1]] = 1
        log_liks = segment_sums(np.log(np.minimum(probs.T, 1, order="C")), offsets)
        return np.maximum(np.exp(log_liks - log_liks.max(axis=0)), _LOANWORD_ODDS)

    def predict(self, texts: pa.Array, penalty: float) -> list:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        vocabulary, word_ids, offsets = _dictionary_encode_words(texts)
        likelihoods = self.word_likelihoods(vocabulary)
        mono_log_liks = segment_sums(
            np.log(likelihoods).take(word_ids, axis=1), offsets, np.float64
        )
        shares = select_languages(
            likelihoods.take(word_ids, axis=1), offsets, mono_log_liks, penalty
        )

        primary = shares.argmax(axis=0)
        all_text_ids = np.arange(len(texts))
        unselected_odds = np.exp(
            np.minimum(mono_log_liks - mono_log_liks[primary, all_text_ids], 0)
        ) * (shares == 0)
        has_letter = pc.match_substring_regex(texts.view(pa.string()), r"\pL").to_numpy(
            False
        )
        is_known = has_letter & (self.totals > 0).any()
        shares *= is_known
        names = pa.array([*self.languages, UNDETERMINED])
        text_ids, lang_ids = np.nonzero(shares.T)
        lang_ids = lang_ids[np.lexsort((-shares[lang_ids, text_ids], text_ids))]
        fields = [names.take(lang_ids), shares[lang_ids, text_ids]]
        mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
        return [
            names.take(np.where(is_known, primary, len(self.languages))),
            shares[primary, all_text_ids] / (1 + unselected_odds.sum(axis=0)),
            to_lists(mixture, np.searchsorted(text_ids, np.arange(len(texts) + 1))),
        ]


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of every `text` whose `lang` isn't null. Duplicate rows count each time.

    Each task aggregates into a fixed-size table, so a dominant language doesn't cause skew.
    """
    labelled = labelled.filter(col("lang").isNotNull())
    labels = (
        labelled.select(col("lang").cast("string")).distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(name for (name,) in labels) or [UNDETERMINED]
    shape = (len(languages), (1 << TABLE_BITS) + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(shape)
        for batch in text_slices(batches, _COUNT_BATCH_BYTES):
            vocabulary, word_ids, offsets = _dictionary_encode_words(batch["text"])
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            pair_counts = pc.value_counts(
                lang_ids[segment_ids(np.diff(offsets))] << 32 | word_ids
            )
            lang_ids, pair_word_ids = divmod(
                pair_counts.field("values").to_numpy(), 1 << 32
            )
            buckets, word_offsets = _hash_ngrams(vocabulary.take(pair_word_ids))
            counts = pair_counts.field("counts").to_numpy().astype(float)
            lengths = np.diff(word_offsets)
            row_starts = np.repeat(lang_ids * shape[1], lengths)
            weights = np.repeat(counts, lengths)
            for order_buckets in buckets:
                np.add.at(table.ravel(), row_starts + order_buckets, weights)
            table[:, -1] += np.bincount(lang_ids, counts * lengths, len(languages))
        return table.ravel()

    rows = labelled.select(col("lang").cast("string"), _sanitize_utf8().alias("text"))
    table = (
        sum_over_partitions(rows, count_ngrams, shape[0] * shape[1])
        .reshape(shape)
        .astype(np.float32)
    )
    return LanguageModel(
        languages, np.ascontiguousarray(table[:, :-1].T), table[:, -1].copy()
    )


def _sanitize_utf8() -> Column:
    """Return `text` as bytes, with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_bytes().cast("string")).cast("binary")


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` columns, predicted from `text` only.

    `languages` lists each selected `lang` and its `share` of the words, largest first. `lang_pred`
    is the first entry, with ties broken by ascending name. `score` is its share times its posterior
    against the unselected languages, so short, ambiguous texts score low.

    A text that is null or has no letters gets `und`, a score of 0 and no languages, as does every
    text if the model had no training data. Existing columns with the output names are replaced,
    duplicate rows get identical results, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        documents,
        lambda texts: broadcast_model.value.predict(texts, penalty),
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>",
        text=_sanitize_utf8(),
        slice_bytes=_LIKELIHOOD_BATCH_BYTES // max(len(model.languages), 4),
    )
