"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector gives each example a latent score, and ordered thresholds map that score to grades:
P(grade >= k) = sigmoid(score - threshold k).
"""

from typing import NamedTuple

import numpy as np

from payrank.llm.descent import Adam

_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


class OrdinalModel(NamedTuple):
    """Weights shared by all grades, and ascending thresholds, one for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, features: SparseMatrix) -> np.ndarray:
        """Return P(grade >= k) for each example and each grade k above the lowest."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def gradients(
    model: OrdinalModel, features: SparseMatrix, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the summed negative log-likelihood with respect to the weights and thresholds."""
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    scores = features.times(model.weights)
    p_at_least = _sigmoid(scores - cutpoints[grades])
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]

    grad_scores = p_at_least + p_above - 1
    grad_weights = np.bincount(
        features.columns,
        features.values * grad_scores[features.rows],
        len(model.weights),
    )
    grad_cutpoints = np.bincount(grades, 1 - p_at_least + gap_term, len(cutpoints))
    grad_cutpoints -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return grad_weights, grad_cutpoints[1:-1]


def fit(
    features: SparseMatrix,
    n_features: int,
    grades: np.ndarray,
    l1: float,
    l2: float,
    steps: int = 400,
) -> OrdinalModel:
    """Maximise the penalised likelihood by projected gradient descent. Grades must be consecutive, starting at 0.

    Weights are constrained to be non-negative: a feature can only raise the grade, so adding benign
    text cannot mask offensive content. The L1 penalty keeps most weights at zero.
    """
    weights = np.zeros(n_features)
    gaps = np.ones(grades.max())
    optimizer = Adam([weights, gaps])
    for step in range(steps):
        grad_weights, grad_thresholds = gradients(
            OrdinalModel(weights, gaps.cumsum()), features, grades
        )
        grad_gaps = grad_thresholds[::-1].cumsum()[::-1]
        optimizer.step(
            [grad_weights + l1 + l2 * weights, grad_gaps],
            _LEARNING_RATE * (1 - step / steps),
        )
        weights.clip(min=0, out=weights)
        gaps[1:].clip(min=_MIN_THRESHOLD_GAP, out=gaps[1:])
    return OrdinalModel(weights, gaps.cumsum())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
