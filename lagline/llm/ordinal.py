"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse feature counts.

The probability that an example's grade exceeds k is `sigmoid(score - thresholds[k])`. The score is
the sum of the example's feature weights and is shared by all thresholds, which are increasing.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from lagline.llm.arrays import lengths_to_offsets, segment_ids

_MIN_THRESHOLD_GAP = 1e-6
_TOLERANCE = 1e-7
_LBFGS_HISTORY_SIZE = 10
# To enter the working set, a feature's negative gradient must exceed the penalty by this fraction.
_ENTRY_MARGIN = 0.01


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood and its score and threshold gradients."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    z_above = scores - bounds[grades + 1]
    z_below = bounds[grades] - scores
    gap_factor = -np.expm1(-np.diff(bounds))
    losses = (
        np.logaddexp(0, z_above) + np.logaddexp(0, z_below) - np.log(gap_factor)[grades]
    )
    p_above = _sigmoid(z_above)
    p_below = _sigmoid(z_below)
    gap_term = (1 / gap_factor - 1)[grades]
    upper_sums = np.bincount(grades, counts * (p_above + gap_term), len(gap_factor))
    lower_sums = np.bincount(grades, counts * (p_below + gap_term), len(gap_factor))
    return (
        (counts * losses).sum(),
        counts * (p_above - p_below),
        lower_sums[1:] - upper_sums[:-1],
    )


def minimize(
    objective: Callable, x0: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimize a convex function subject to `lower_bounds` using projected L-BFGS.

    `objective` returns the value and gradient. Stops when the improvement is within tolerance.
    """
    x, (value, grad), history = x0, objective(x0), []
    while True:
        is_free = (x > lower_bounds) | (grad < 0)
        direction = -_apply_inverse_hessian(grad * is_free, history, is_free)
        step_size = 1.0
        while True:
            new_x = np.maximum(x + step_size * direction, lower_bounds)
            new_value, new_grad = objective(new_x)
            if (
                new_value <= value + 1e-4 * min(grad @ (new_x - x), 0)
                or step_size < 1e-12
            ):
                break
            step_size /= 2
        is_stalled = not value - new_value > _TOLERANCE * max(abs(value), 1)
        if is_stalled and not history:
            return x
        history = [] if is_stalled else [*history, (new_x - x, new_grad - grad)]
        x = new_x
        value = new_value
        grad = new_grad
        history = history[-_LBFGS_HISTORY_SIZE:]


def _apply_inverse_hessian(
    grad: np.ndarray, history: list, is_free: np.ndarray
) -> np.ndarray:
    pairs = [(s * is_free, y * is_free) for s, y in history]
    pairs = [(s, y, s @ y) for s, y in pairs if s @ y > 1e-12]
    if not pairs:
        return grad / max(np.abs(grad).max(), 1)
    alphas = []
    for s, y, curvature in reversed(pairs):
        alphas.append(s @ grad / curvature)
        grad = grad - alphas[-1] * y
    _, y, curvature = pairs[-1]
    grad = grad * curvature / (y @ y)
    for (s, y, curvature), alpha in zip(pairs, reversed(alphas)):
        grad = grad + (alpha - y @ grad / curvature) * s
    return grad


def fit_ordinal(
    chunks: Sequence[tuple[np.ndarray, np.ndarray]],
    n_features: int,
    grades: np.ndarray,
    counts: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that minimize the loss with an L1 `penalty` on the weights.

    Each chunk holds the feature indices of a batch of examples and each example's offset into them.
    A feature counts once per occurrence. Every grade from 0 to the maximum must be present.
    Weights are non-negative so that benign padding can't offset features that raise a grade. The
    solution is sparse, so the fit grows a working set until no other feature could improve it.
    """
    grade_cdf = np.cumsum(np.bincount(grades, counts))[:-1] / counts.sum()
    gaps = np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)
    weights = np.zeros(n_features)
    scores = np.zeros(len(grades))
    chunk_starts = lengths_to_offsets([len(offsets) - 1 for _, offsets in chunks])

    def iter_entries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk_start, (features, offsets) in zip(chunk_starts, chunks):
            yield chunk_start + segment_ids(np.diff(offsets)), features

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(ids, values[rows], n_features) for rows, ids in iter_entries()
        )

    active = np.zeros(n_features, bool)
    scale = np.sqrt(sum_by_feature(counts))
    while len(gaps):
        gain = (
            -sum_by_feature(ordinal_loss(scores, np.cumsum(gaps), grades, counts)[1])
            - penalty
        )
        candidates = np.flatnonzero(~active & (gain > _ENTRY_MARGIN * penalty))
        if not len(candidates):
            break
        ranked = candidates[
            np.argsort(-gain[candidates] / scale[candidates], kind="stable")
        ]
        active[ranked[: 256 + active.sum()]] = True
        col_index = np.cumsum(active) - 1
        entries = [
            (rows[active[ids]], col_index[ids[active[ids]]])
            for rows, ids in iter_entries()
        ]
        rows, columns = map(np.concatenate, zip(*entries))
        fitted = _fit_working_set(
            rows, columns, weights[active], gaps, grades, counts, penalty
        )
        weights[active], gaps = fitted
        scores = np.bincount(rows, fitted[0][columns], len(grades))
    return weights, np.cumsum(gaps)


def _fit_working_set(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    gaps: np.ndarray,
    grades: np.ndarray,
    counts: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Fit the working set's weights and the threshold gaps, warm-starting from the given values."""
    size = len(weights)

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(rows, x[columns], len(grades))
        loss, score_grad, threshold_grad = ordinal_loss(
            scores, np.cumsum(x[size:]), grades, counts
        )
        weight_grad = np.bincount(columns, score_grad[rows], size) + penalty
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        return loss + penalty * x[:size].sum(), np.concatenate([weight_grad, gap_grad])

    lower = np.concatenate(
        [np.zeros(size), [-np.inf], np.full(len(gaps) - 1, _MIN_THRESHOLD_GAP)]
    )
    return np.split(minimize(objective, np.concatenate([weights, gaps]), lower), [size])
