"""A small causal self-attention language model in NumPy, with manual backpropagation.

Each text is split into overlapping windows. A window scores `stride` tokens and includes `overlap`
preceding tokens, so every token is scored exactly once with at least that much context. A token
attends only to itself and earlier tokens, by content and relative position. The attention output
gates a mixture of distributions over the vocabulary, which predicts the next token. This gives an
exact probability at a cost that doesn't grow with the vocabulary size.

With a single head, the key projection is folded into `query`, the output projection into `value`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lagline.llm.arrays import lengths_to_offsets, concat_ranges

# Softmax approximates exp(s) as exp(4 asinh(s / 4)): a sqrt and two squarings are much faster.
_POWER = 4

_WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Time per token scales with `width * (stride + overlap)`."""

    width: int = 8
    components: int = 8
    stride: int = 16
    overlap: int = 8


class TokenWindows(NamedTuple):
    """Windows over a stream of token IDs in which every text is padded on both sides."""

    stream: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


class AttentionModel:
    """Model parameters for a given vocabulary size, exposed as named views of one flat `vector`.

    Token 0 precedes each text and is never predicted: as a target, it is treated as padding.
    """

    def __init__(
        self,
        vocab_size: int,
        architecture: Architecture,
        vector: np.ndarray | None = None,
    ):
        width = architecture.width
        components = architecture.components
        self.architecture = architecture
        self.span = architecture.stride + architecture.overlap
        self.tokens = vocab_size
        self._shapes = {
            "embedding": (vocab_size, width),
            "query": (width, width),
            "distance": (self.span,),
            "own": (width, components),
            "value": (width, components),
            "emission": (vocab_size, components),
        }
        size = sum(map(math.prod, self._shapes.values()))
        self.vector = np.zeros(size, np.float32) if vector is None else vector
        self.distances = np.arange(architecture.overlap, self.span)[
            :, None
        ] - np.arange(self.span)

    @classmethod
    def initial(
        cls, counts: np.ndarray, architecture: Architecture, seed: int
    ) -> "AttentionModel":
        """Initialize a model, splitting each token's count randomly across mixture components."""
        model = cls(len(counts), architecture)
        rng = np.random.default_rng(seed)
        model.vector[:] = rng.normal(0, 0.3, len(model.vector))
        params = model.parts(model.vector)
        # Break symmetry: components that start out similar tend to stay so, with one dominating.
        shares = rng.lognormal(0, 1.5, params["emission"].shape)
        params["emission"][:] = np.log(
            shares * ((counts + 0.5) / shares.sum(axis=1))[:, None]
        )
        params["distance"][:] = -np.log1p(np.arange(model.span))
        return model

    def with_vector(self, vector: np.ndarray) -> "AttentionModel":
        """Return a model of the same shape with a copy of the given parameters."""
        return AttentionModel(self.tokens, self.architecture, vector.astype(np.float32))

    def parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter or gradient vector into named views."""
        views = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes.values()])
        )
        return {
            name: v.reshape(shape)
            for (name, shape), v in zip(self._shapes.items(), views)
        }

    def windows(self, tokens: np.ndarray, offsets: np.ndarray) -> TokenWindows:
        """Build windows over concatenated texts, padded so that no window spans two texts."""
        stride = self.architecture.stride
        left_pad = self.architecture.overlap + 1
        lengths = np.diff(offsets)
        counts = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(left_pad + stride * counts)
        runs = np.column_stack(
            [np.full(len(counts), left_pad), lengths, stride * counts - lengths]
        )
        stream = np.zeros(padded_offsets[-1], tokens.dtype)
        stream[np.repeat(np.tile([False, True, False], len(counts)), runs.ravel())] = (
            tokens
        )
        starts = np.repeat(padded_offsets[:-1], counts) + stride * concat_ranges(
            0, counts
        )
        return TokenWindows(stream, starts, lengths_to_offsets(counts))

    def log_probabilities(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the scored tokens in each window."""
        weights = _Weights(self)
        passes = (
            _ForwardPass(weights, batch) for batch in self._batches(stream, starts)
        )
        return np.concatenate(
            [np.zeros(0), *(forward.log_probabilities() for forward in passes)]
        )

    def gradient(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the gradient of the total log probability of the windows."""
        weights = _Weights(self)
        flat_grad = np.zeros_like(self.vector)
        grads = self.parts(flat_grad)
        for batch in self._batches(stream, starts):
            _ForwardPass(weights, batch).add_gradient(grads)
        grads["emission"] -= weights.emission * _row_sums(grads["emission"].T).T
        return flat_grad

    def _batches(self, stream: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        for offset in range(0, len(starts), _WINDOWS_AT_ONCE):
            all_windows = np.lib.stride_tricks.sliding_window_view(
                stream, self.span + 1
            )
            yield all_windows[starts[offset : offset + _WINDOWS_AT_ONCE]].astype(
                np.intp
            )


class _Weights:
    """Weights precomputed from the model parameters for the forward and backward passes."""

    def __init__(self, model: AttentionModel):
        params = model.parts(model.vector)
        self.overlap = model.architecture.overlap
        self.distances = model.distances
        self.embedding = params["embedding"]
        self.query, self.own, self.value = (
            params[k] / _POWER for k in ("query", "own", "value")
        )
        self.token_queries = self.embedding @ self.query
        self.token_gates = self.embedding @ self.own
        # Causal mask: future tokens get a prior of zero.
        self.prior = np.exp(params["distance"])[self.distances] * (self.distances >= 0)
        self.emission = np.exp(params["emission"])
        self.emission[0] = 0
        self.emission /= self.emission.sum(axis=0, dtype=np.float64).astype(
            self.emission.dtype
        )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums as a column vector. For short rows, matmul is much faster than `sum`."""
    return (values @ np.ones(values.shape[1], values.dtype))[:, None]


def _powers(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given `scores / _POWER`, return the gradient divisor and approximate `exp(scores)` in place."""
    root = scaled * scaled
    root += 1
    scaled += np.sqrt(root, out=root)
    scaled *= scaled
    scaled *= scaled
    return root, scaled


class _ForwardPass:
    """The forward pass over a batch of windows. 2D arrays have one row per target token."""

    def __init__(self, weights: _Weights, batch: np.ndarray):
        self.weights, self.batch = weights, len(batch)
        self.inputs = batch[:, :-1]
        self.targets = batch[:, weights.overlap + 1 :].ravel()
        self.keys = weights.embedding.take(self.inputs, axis=0)
        self.current = self.inputs[:, weights.overlap :].ravel()
        self.queries = weights.token_queries.take(self.current, axis=0)

        scores = self._stacked(self.queries) @ self.keys.transpose(0, 2, 1)
        self.score_root, self.attention = _powers(scores)
        self.attention *= weights.prior
        self.scale = 1 / _row_sums(self._flat(self.attention))
        self.context = self._flat(self.attention @ self.keys) * self.scale

        logits = self.context @ weights.value
        logits += weights.token_gates.take(self.current, axis=0)
        self.gate_root, self.gates = _powers(logits)
        self.joint = weights.emission.take(self.targets, axis=0)
        self.joint *= self.gates
        self.all_gates = _row_sums(self.gates)
        self.is_scored = (self.targets > 0)[:, None]
        self.mass = np.where(self.is_scored, _row_sums(self.joint), self.all_gates)

    def _stacked(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(self.batch, -1, rows.shape[-1])

    @staticmethod
    def _flat(stacked: np.ndarray) -> np.ndarray:
        return stacked.reshape(-1, stacked.shape[-1])

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.log(self.mass / self.all_gates).reshape(self.batch, -1)
        return log_probs.sum(axis=1, dtype=np.float64)

    def add_gradient(self, grads: dict[str, np.ndarray]) -> None:
        """Accumulate this batch's gradients. For `emission`, add expected counts per component."""
        weights = self.weights
        embeddings = weights.embedding.take(self.current, axis=0)
        posteriors = self.joint / self.mass
        _scatter_add(grads["emission"], self.targets, posteriors)
        d_gate = posteriors - self.gates * (self.is_scored / self.all_gates)
        d_gate /= self.gate_root
        grads["own"] += embeddings.T @ d_gate
        grads["value"] += self.context.T @ d_gate

        d_context = d_gate @ (_POWER * weights.value.T) * self.scale
        d_score = self._flat(self._stacked(d_context) @ self.keys.transpose(0, 2, 1))
        d_score -= _row_sums(d_context * self.context)
        d_score = self._stacked(d_score)
        d_score *= self.attention
        causal = weights.distances >= 0
        np.add.at(
            grads["distance"], weights.distances[causal], d_score.sum(axis=0)[causal]
        )
        d_score /= self.score_root
        d_query = self._flat(d_score @ self.keys)
        grads["query"] += embeddings.T @ d_query

        d_key = self.attention.transpose(0, 2, 1) @ self._stacked(d_context)
        d_key += d_score.transpose(0, 2, 1) @ self._stacked(_POWER * self.queries)
        d_embeddings = d_gate @ (_POWER * weights.own.T) + d_query @ (
            _POWER * weights.query.T
        )
        d_key[:, weights.overlap :] += self._stacked(d_embeddings)
        _scatter_add(grads["embedding"], self.inputs.ravel(), self._flat(d_key))


def _scatter_add(table: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `table[indices]`, summing duplicates. Complex views add two columns at once."""
    if table.shape[1] % 2 == 0:
        table, values = (
            array.view(f"c{2 * array.itemsize}") for array in (table, values)
        )
    for column in range(table.shape[1]):
        np.add.at(table[:, column], indices, values[:, column])


class Trainer:
    """Trains a copy of a model with Adam, one batch of windows at a time."""

    def __init__(self, model: AttentionModel, learning_rate: float):
        self.model = model.with_vector(model.vector)
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(model.vector)
        self._square = np.zeros_like(model.vector)

    def step(self, stream: np.ndarray, starts: np.ndarray) -> None:
        """Take one gradient ascent step on the given windows."""
        grad = self.model.gradient(stream, starts)
        self._steps += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.model.vector += step_size * self._mean / (np.sqrt(self._square) + 0.01)
