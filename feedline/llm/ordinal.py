"""Cumulative-link ordinal regression on sparse features.

A text has one score, the sum of its features' weights. The chance that its grade
exceeds g is ``sigmoid(score - thresholds[g])``: all grades share the weights, and the
thresholds are kept in order. The model is fitted on the rows it is given, by proximal
gradient steps with momentum; an L1 penalty sets the weights of uninformative features to 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: Added to a feature's mean square before scaling: features of a few rows stay small.
LEAST_SIZE = 1e-3


def _sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, dtype=np.float64)))


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature number and ascending ``thresholds``, one fewer than there are grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > g) for each score (rows) and threshold (columns)."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds[None, :])

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of the tail probabilities."""
        return self.tails(scores).sum(axis=1)


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray,
        n_features: int, l1: float = 0.02, steps: int = 400) -> OrdinalModel:
    """Fit on sparse entries: ``values[i]`` is feature ``features[i]`` of row ``rows[i]``.

    ``grades`` holds each row's grade, 0 to the highest. Grades weigh equally, however many
    rows each has. Features are scaled to equal size while fitting, so that rare telling ones
    count against common ones; the penalty ``l1`` is on the scaled weights. With a single grade, or no rows, all weights are 0 and the thresholds
    put every text into that grade.
    """
    top = int(grades.max(initial=0))
    levels = np.arange(max(top, 1))
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(n_features), np.where(levels < top, -20.0, 20.0))
    share = np.bincount(grades, minlength=top + 1).astype(np.float64)
    weight = (1.0 / share[grades]) / np.count_nonzero(share)
    scale = np.sqrt(np.bincount(features, weight[rows] * values * values, minlength=n_features) + LEAST_SIZE)
    values = values / scale[features]
    above = grades[:, None] > levels[None, :]
    # The curvature of the loss is at most a quarter of the weighted squared row norms.
    norms = np.bincount(rows, values * values, minlength=len(grades))
    rate = 1.0 / max(1e-12, 0.25 * len(levels) * float((weight * (norms + 1)).sum()))
    w, cut = np.zeros(n_features), np.linspace(-1.0, 1.0, len(levels)) if len(levels) > 1 else np.zeros(1)
    w_ahead, cut_ahead, t = w, cut, 1.0
    for _ in range(steps):
        scores = np.bincount(rows, w_ahead[features] * values, minlength=len(grades))
        error = (_sigmoid(scores[:, None] - cut_ahead[None, :]) - above) * weight[:, None]
        slope = np.bincount(features, error.sum(axis=1)[rows] * values, minlength=n_features)
        w_next = w_ahead - rate * slope
        w_next = np.sign(w_next) * np.maximum(np.abs(w_next) - rate * l1, 0.0)
        cut_next = np.maximum.accumulate(cut_ahead + rate * error.sum(axis=0))
        t_next = 0.5 * (1.0 + np.sqrt(1.0 + 4.0 * t * t))
        w_ahead = w_next + (t - 1.0) / t_next * (w_next - w)
        cut_ahead = cut_next + (t - 1.0) / t_next * (cut_next - cut)
        w, cut, t = w_next, cut_next, t_next
    return OrdinalModel(w / scale, cut)
