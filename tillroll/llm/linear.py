"""Small linear models trained on bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` different rows of each value of ``label``, the same ones on every run.

    Rows are drawn by a hash of all their columns, and equal rows count once, so neither a missing
    nor a repeated id draws more. The expected number stays four standard deviations below
    ``per_label``. Rows without a label are left out."""
    known = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not counts:
        return known
    shares = {value: 1.0 if n <= per_label else (per_label - 4 * per_label**0.5) / n for value, n in counts.items()}
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(label))
    return known.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) < share * (1 << 40)).dropDuplicates()


def _descend(gradient, size: int, smoothness: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent from zero."""
    w = ahead = np.zeros(size, dtype=np.float32)
    for t in range(steps):
        new = (ahead - gradient(ahead) / smoothness).astype(np.float32)
        ahead = (new + t / (t + 3) * (new - w)).astype(np.float32)
        w = new
    return w


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)


def _largest(x: np.ndarray) -> float:
    """The largest eigenvalue of x'x, by power iteration, with some room."""
    v = np.ones(x.shape[1], dtype=x.dtype)
    for _ in range(15):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) or 1.0
    return 1.2 * float(np.linalg.norm(x @ v)) ** 2 + 1e-9


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    x, y = _with_bias(x), np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))

    def gradient(w):
        slack = np.maximum(0, 1 - y * (x @ w))
        return penalty * w - 2 * x.T @ (weight * slack * y).astype(np.float32)

    return _descend(gradient, x.shape[1], penalty + 2 * _largest(x * np.sqrt(weight).astype(np.float32)[:, None]), steps)


def fit_logistic(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a penalised logistic regression."""
    x, y = _with_bias(x), positive.astype(float)

    def gradient(w):
        return penalty * w + x.T @ ((sigmoid(x @ w) - y) / len(y)).astype(np.float32)

    return _descend(gradient, x.shape[1], penalty + _largest(x) / (4 * len(y)), steps)


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def out_of_fold(x: np.ndarray, positive: np.ndarray, folds: int = 5) -> np.ndarray:
    """Probability of each row under a model fitted without its fold."""
    fold, out = np.arange(len(x)) % folds, np.zeros(len(x))
    for f in range(folds):
        own = fold == f
        if own.any() and not own.all():
            out[own] = sigmoid(margins(x[own], fit_logistic(x[~own], positive[~own])))
    return out
