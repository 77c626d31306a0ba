"""Linear models over sparse hashed features, fitted on samples of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Feature values of ``size`` rows as parallel (row, column, value) arrays."""

    row: np.ndarray
    col: np.ndarray
    value: np.ndarray
    size: int
    width: int

    @classmethod
    def stack(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]], width: int) -> "SparseRows":
        lengths = [len(cols) for cols, _ in rows]
        empty = [np.empty(0)]
        return cls(np.repeat(np.arange(len(rows)), lengths),
                   np.concatenate([c for c, _ in rows] or empty).astype(np.int64),
                   np.concatenate([v for _, v in rows] or empty).astype(np.float64),
                   len(rows), width)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.col], self.size)

    def transposed_dot(self, residual: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, self.value * residual[self.row], self.width)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(x: SparseRows, target: np.ndarray, loss: str, l1: float = 0.0, l2: float = 1e-4,
               importance: np.ndarray | None = None, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the mean loss by accelerated proximal gradient steps.

    ``loss`` is "logistic" (``target`` from 0 to 1, also in between) or "hinge", the squared
    hinge of a support vector machine (``target`` -1 or 1). The bias is not penalised.
    """
    share = np.full(x.size, 1.0) if importance is None else np.asarray(importance, float)
    share = share / max(share.sum(), 1e-12)
    probe = np.ones(x.width)
    bound = 1.0
    for _ in range(12):
        probe = x.transposed_dot(share * x.dot(probe))
        bound = float(np.linalg.norm(probe)) or 1.0
        probe /= bound
    step = 1.0 / ((0.25 if loss == "logistic" else 2.0) * (1.5 * bound + 1.0) + l2)
    weights, bias = np.zeros(x.width), 0.0
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        margin = x.dot(ahead) + ahead_bias
        if loss == "logistic":
            slope = share * (sigmoid(margin) - target)
        else:
            slope = -2.0 * share * target * np.maximum(0.0, 1.0 - target * margin)
        new = ahead - step * (x.transposed_dot(slope) + l2 * ahead)
        new = np.sign(new) * np.maximum(0.0, np.abs(new) - step * l1)
        new_bias = ahead_bias - step * slope.sum()
        following = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, momentum = new, new_bias, following
    return weights, float(bias)
