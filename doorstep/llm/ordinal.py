"""Fit a cumulative-link (proportional odds) model to sparse features.

Following McCullagh, "Regression Models for Ordinal Data" (1980), a single weight vector produces a score, and ordered
thresholds map it to ordinal levels: ``P(level > j) = sigmoid(score - threshold[j])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
# The z-score that a feature's association must exceed to be considered significant.
_SIGNIFICANCE_THRESHOLD = 2.5
# The log ratio that common words can reach just because some levels have longer texts than others.
_EFFECT_SIZE_THRESHOLD = 1.5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights.take(self.columns), n_rows)

    def transposed(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def score_features(feature_counts: np.ndarray, level_sizes: np.ndarray) -> np.ndarray:
    """Score how well each feature separates adjacent levels; 0 unless the difference is both significant and large.

    ``feature_counts`` holds the number of rows with each feature per level, and ``level_sizes`` the total rows per
    level. Scaling by the log ratio follows Wang and Manning, "Baselines and Bigrams" (2012).
    """
    max_scores = np.zeros(feature_counts.shape[1])
    for (low_counts, low_size), (high_counts, high_size) in pairwise(
        zip(feature_counts, level_sizes)
    ):
        pooled_rate = (low_counts + high_counts + 2) / (low_size + high_size + 4)
        smoothing = 1 / (low_size + high_size)
        std_error = np.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / low_size + 1 / high_size)
        )
        significance = (
            np.abs(low_counts / low_size - high_counts / high_size) / std_error
            - _SIGNIFICANCE_THRESHOLD
        )
        effect = (
            np.abs(
                np.log(
                    (low_counts / low_size + smoothing)
                    / (high_counts / high_size + smoothing)
                )
            )
            - _EFFECT_SIZE_THRESHOLD
        )
        max_scores = np.maximum(
            max_scores, np.sqrt(significance.clip(0)) * effect.clip(0)
        )
    return max_scores


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, scale: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and increasing thresholds. ``levels`` must cover 0, 1, ... without gaps.

    The ridge ``penalty`` applies to each weight divided by its feature's ``scale``; a scale of 0 excludes the feature.
    """
    weights = np.zeros(len(scale))
    n_thresholds = levels.max(initial=0)
    is_active = scale > 0
    if not n_thresholds:
        return weights, np.zeros(0)
    rows, columns, values = (
        component[is_active[features.columns]] for component in features
    )
    scaled_features = SparseRows(
        rows, (np.cumsum(is_active) - 1)[columns], values * scale[columns]
    )
    params = _minimise_lbfgs(
        build_objective(scaled_features, levels, penalty),
        np.zeros(n_thresholds + is_active.sum()),
    )
    weights[is_active] = params[n_thresholds:] * scale[is_active]
    return weights, _thresholds_from_spacing(params[:n_thresholds])


def _thresholds_from_spacing(spacing: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the subsequent log gaps to thresholds that are guaranteed to be ordered."""
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def build_objective(
    features: SparseRows, levels: np.ndarray, penalty: float
) -> Callable:
    """Return a function that maps ``[*spacing, *weights]`` to the penalised negative log-likelihood and gradient."""
    n_thresholds = levels.max()

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        spacing = np.minimum(params[:n_thresholds], 50)
        weights = params[n_thresholds:]
        thresholds = _thresholds_from_spacing(spacing)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights, len(levels))
        lower_margin = scores - bounds[levels]
        upper_margin = bounds[levels + 1] - scores
        # P(level) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)) avoids catastrophic cancellation.
        gap = np.maximum(np.diff(bounds), 1e-12)[levels]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gap))
        ).sum()
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        prob_below = sigmoid(-lower_margin)
        prob_above = sigmoid(-upper_margin)
        grad_bounds = np.bincount(levels, prob_below + gap_term, n_thresholds + 2)
        grad_bounds -= np.bincount(levels + 1, prob_above + gap_term, n_thresholds + 2)
        grad_spacing = np.cumsum((grad_bounds[1:-1] + penalty * thresholds)[::-1])[::-1]
        grad_spacing[1:] *= np.exp(spacing[1:])
        grad_weights = (
            features.transposed().times(prob_above - prob_below, len(weights))
            + penalty * weights
        )
        squared_norm = weights @ weights + thresholds @ thresholds
        return loss + penalty * squared_norm / 2, np.concatenate(
            [grad_spacing, grad_weights]
        )

    return compute_loss_and_gradient


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-7 * loss:
            break
    return params
