"""Score documents with a causal self-attention model trained on the corpus itself.

The corpus is materialized once as blocks of dictionary-encoded words, each with the subword ids of
its vocabulary. After a short shared warm-up, every task trains a model replica on all training
windows in its blocks, and the replicas are averaged, weighted by window count. Only parameters are
shuffled. A word unigram model, built from exact corpus counts, provides a baseline score.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lagline.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    segment_sums,
    span_hashes,
    to_lists,
)
from lagline.llm.attention import Architecture, AttentionModel, Trainer, TokenWindows
from lagline.llm.blocks import BLOCK_BYTES, Blocks, KeyCounter, iter_rows, unpack
from lagline.llm.frames import materialize, sum_over_partitions, wrap_row
from lagline.llm.subwords import (
    get_encoder,
    read_tokenizer,
    vocabulary_size,
    append_end_id,
)
from lagline.llm.texts import WHITESPACE, flatten, split_words, text_bytes

LEARNING_RATE = 0.03
STEP_WINDOWS = 2048
WARM_UP_STEPS = 200

_WARM_UP_BLOCKS = 4
_WARM_UP_WINDOWS = 384
_RESULT_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "train_tokens": "long",
    "base_score": "double",
    "score": "double",
    "n_subwords": "long",
}


class _Block(NamedTuple):
    """Dictionary-encoded documents, with the flattened bytes and subword ids of their vocabulary.

    `vocabulary` holds each word's byte length, subword count and training frequency in this block.
    Its last entry is the empty word, which marks the end of every text and has a dedicated id.
    """

    documents: pa.RecordBatch
    vocabulary: pa.RecordBatch
    letters: pa.RecordBatch
    subwords: pa.RecordBatch

    @classmethod
    def encode(cls, batch: pa.RecordBatch, tokenizer: Broadcast) -> "_Block":
        encoder = get_encoder(tokenizer.value)
        words, offsets = split_words(batch["text"], WHITESPACE)
        encoded = words.dictionary_encode()
        end_id = encoder.vocabulary_size
        word_ids, offsets = append_end_id(
            encoded.indices.to_numpy(), offsets, len(encoded.dictionary)
        )
        word_bytes, byte_offsets = flatten(encoded.dictionary)
        subword_ids, subword_offsets = encoder.encode(
            pc.binary_join_element_wise(b"", encoded.dictionary, b" ")
        )
        train_word_ids = word_ids[
            np.repeat(batch["trains"].to_numpy(False), np.diff(offsets))
        ]
        vocabulary = {
            "letters": np.append(np.diff(byte_offsets), 0),
            "subwords": np.append(np.diff(subword_offsets), 1),
            "trained": np.bincount(train_word_ids, minlength=len(subword_offsets)),
        }
        return cls(
            batch.drop_columns("text").append_column(
                "words", to_lists(word_ids, offsets)
            ),
            pa.record_batch(
                {name: values.astype(np.int32) for name, values in vocabulary.items()}
            ),
            pa.record_batch({"byte": word_bytes}),
            pa.record_batch(
                {
                    "id": np.append(subword_ids, end_id).astype(
                        np.min_scalar_type(end_id)
                    )
                }
            ),
        )

    def word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash and its count in the block's training documents."""
        lengths = self.vocabulary["letters"].to_numpy()
        hashes = span_hashes(
            self.letters["byte"].to_numpy(), lengths_to_offsets(lengths)[:-1], lengths
        )
        return hashes, self.vocabulary["trained"].to_numpy()

    def spell(
        self, texts: pa.ListArray, token_map: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand word ids to subwords and apply `token_map`; return the tokens and text offsets."""
        subword_offsets = lengths_to_offsets(self.vocabulary["subwords"].to_numpy())
        word_ids, offsets = from_lists(texts)
        tokens, token_offsets = from_lists(
            to_lists(token_map[self.subwords["id"]], subword_offsets).take(word_ids)
        )
        return tokens, token_offsets[offsets]


def _count_subwords(blocks: Blocks, vocab_size: int) -> tuple[np.ndarray, int]:
    """Return the training frequency of each subword id and the total number of training words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(vocab_size + 1)
        for row in iter_rows(batches):
            block = _Block(*unpack(row["content"]))
            counts = block.vocabulary["trained"].to_numpy()
            weights = np.repeat(counts, block.vocabulary["subwords"])
            totals += np.append(
                np.bincount(block.subwords["id"], weights, vocab_size), counts.sum()
            )
        return totals

    totals = sum_over_partitions(blocks.table, count_partition, vocab_size + 1)
    return totals[:-1], int(totals[-1])


class _SubwordModel:
    """An attention model over the subword ids seen in training; unseen ids all map to token 1."""

    def __init__(self, counts: np.ndarray, architecture: Architecture, seed: int):
        self._tokens = np.where(counts > 0, np.cumsum(counts > 0) + 1, 1).astype(
            np.int32
        )
        self._log_unseen = math.log(max((counts == 0).sum(), 1))
        self.network = AttentionModel.initial(
            np.r_[0, 0, counts[counts > 0]], architecture, seed
        )

    def training_windows(self, content: bytes) -> TokenWindows:
        """Return the token windows of a serialized block's training documents."""
        block = _Block(*unpack(content))
        texts = block.documents["words"].filter(block.documents["trains"])
        return self.network.windows(*block.spell(texts, self._tokens))

    def score(self, block: _Block) -> list[np.ndarray]:
        """Return each document's log10 probability and subword count."""
        tokens, offsets = block.spell(block.documents["words"], self._tokens)
        windows = self.network.windows(tokens, offsets)
        log_probs = self.network.log_probabilities(windows.stream, windows.starts)
        n_unseen = np.diff(np.searchsorted(np.flatnonzero(tokens == 1), offsets))
        log_probs = (
            segment_sums(log_probs, windows.offsets) - n_unseen * self._log_unseen
        )
        return [log_probs / math.log(10), np.diff(offsets)]


def _warm_up(model: _SubwordModel, blocks: Blocks, seed: int) -> AttentionModel:
    """Pretrain on a few sampled blocks so the per-task replicas stay close enough to average."""
    block_ids = blocks.table.select("block").orderBy(xxhash64("block", lit(seed)))
    is_sampled = col("block").isin(
        [block_id for (block_id,) in block_ids.take(_WARM_UP_BLOCKS)]
    )
    broadcast_model = blocks.table.sparkSession.sparkContext.broadcast(model)

    def warm_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rows = sorted(iter_rows(batches), key=lambda block: block["block"])
        samples = [
            broadcast_model.value.training_windows(block["content"]) for block in rows
        ]
        samples = [windows for windows in samples if len(windows.starts)]
        trainer = Trainer(broadcast_model.value.network, LEARNING_RATE)
        rng = np.random.default_rng(seed)
        for windows in islice(cycle(samples), WARM_UP_STEPS):
            trainer.step(windows.stream, rng.choice(windows.starts, _WARM_UP_WINDOWS))
        return trainer.model.vector

    sample = blocks.table.filter(is_sampled).repartition(1)
    vector = sum_over_partitions(sample, warm_up, len(model.network.vector))
    return model.network.with_vector(vector)


def _train_epoch(model: _SubwordModel, blocks: Blocks, seed: int) -> AttentionModel:
    """Train a replica per task for one epoch and return their average, weighted by window count."""
    broadcast_model = blocks.table.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer = Trainer(broadcast_model.value.network, LEARNING_RATE)
        n_windows = 0
        for block in iter_rows(batches):
            windows = broadcast_model.value.training_windows(block["content"])
            starts = np.random.default_rng([seed, block["block"]]).permutation(
                windows.starts
            )
            for offset in range(0, len(starts), STEP_WINDOWS):
                trainer.step(windows.stream, starts[offset : offset + STEP_WINDOWS])
            n_windows += len(starts)
        return n_windows * np.append(trainer.model.vector, 1.0)

    total = sum_over_partitions(
        blocks.table, train_partition, len(model.network.vector) + 1
    )
    return (
        model.network.with_vector(total[:-1] / total[-1])
        if total[-1]
        else model.network
    )


def score_with_attention(
    documents: DataFrame,
    train_filter: Column,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    tokenizer_path: str | None = None,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that match `train_filter`, then score all documents.

    A text's tokens are its words, split on ASCII whitespace with A-Z lowercased, plus an end token.
    These columns replace `text` and any existing columns of the same name; others pass through:

    - `score`: the model's log10 probability of the `n_subwords` subword ids of those tokens.
    - `n_tokens`: the token count, of which `n_known` occur among the `train_tokens`.
    - `base_score`: the tokens' log10 probability under a unigram model with add-one smoothing.

    A null or empty text has only the end token, and a null `train_filter` counts as false.
    Duplicate rows are trained on once per occurrence and get identical scores. With no training
    data, all subwords are equally likely. Empty input gives empty output. Words are compared by
    64-bit hash. Results are deterministic for the same files and partitioning; a different
    partitioning averages different replicas, which changes `score` slightly.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_definition = read_tokenizer(tokenizer_path)
    rows = documents.select(
        wrap_row().dropFields("text").alias("row"),
        train_filter.eqNullSafe(True).alias("trains"),
        text_bytes().alias("text"),
    )
    encode = partial(_Block.encode, tokenizer=sc.broadcast(tokenizer_definition))
    blocks = Blocks(rows, materialize, block_bytes, encode)
    counter = KeyCounter(blocks.text_bytes // 24, at_least=1)
    messages = materialize(
        counter.count(blocks, lambda *tables: _Block(*tables).word_counts())
    )
    n_distinct_words = messages.agg(F.sum("new_keys")).first()[0] or 0
    subword_counts, n_train_words = _count_subwords(
        blocks, vocabulary_size(tokenizer_definition) + 1
    )

    model = _SubwordModel(subword_counts, architecture, seed)
    if n_train_words:
        model.network = _warm_up(model, blocks, seed)
        for epoch in range(epochs):
            model.network = _train_epoch(model, blocks, seed + epoch)
    broadcast_model = sc.broadcast(model)

    def score_block(messages: list[dict], *tables: pa.RecordBatch) -> list:
        block = _Block(*tables)
        counts = counter.totals(block.word_counts()[0], messages)
        unigram_log_probs = np.log10(
            (counts + 1) / (n_train_words + n_distinct_words + 1)
        )
        word_ids, offsets = from_lists(block.documents["words"])
        return [
            np.diff(offsets),
            segment_sums((counts > 0)[word_ids], offsets, np.int64),
            np.full(len(block.documents), n_train_words),
            segment_sums(unigram_log_probs[word_ids], offsets),
            *broadcast_model.value.score(block),
        ]

    return blocks.with_results(messages, score_block, _RESULT_TYPES)
