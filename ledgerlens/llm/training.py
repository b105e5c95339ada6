"""Bounded samples of labelled rows, and small linear classifiers fitted to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F


def labelled_sample(labels, label, rows_per_class, keep=None):
    """(doc_id, label) of at most ``rows_per_class`` rows of each class 0 and 1, chosen by a hash of doc_id.

    Null ids and labels are skipped.  ``keep`` is a condition on doc_id that training rows must meet.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    if keep is not None:
        rows = rows.where(keep)
    picked = [rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for value in (0, 1)]
    return picked[0].unionByName(picked[1]).dropDuplicates(["doc_id"])


class SparseRows:
    """Rows of (column, value) pairs with the two products that a linear model needs."""

    def __init__(self, columns, values, width):
        self.lengths = np.array([len(c) for c in columns], np.int64)
        self.columns = np.concatenate([*columns, np.zeros(0, np.int64)]).astype(np.int64)
        self.values = np.concatenate([*values, np.zeros(0)]).astype(np.float64)
        self.row = np.repeat(np.arange(len(columns)), self.lengths)
        self.width = width

    def dot(self, weights):
        return np.bincount(self.row, self.values * weights[self.columns], minlength=len(self.lengths))

    def dot_transposed(self, residuals):
        return np.bincount(self.columns, self.values * residuals[self.row], minlength=self.width)


def fit_logistic(rows: SparseRows, labels, penalty=1e-4, steps=150, rate=0.05):
    """Weights and bias of a class-balanced logistic regression, by Adam over all rows."""
    labels = np.asarray(labels, float)
    share = np.where(labels > 0, labels.mean(), 1 - labels.mean())
    importance = 0.5 / np.maximum(share, 1e-9) / max(len(labels), 1)
    weights = np.zeros(rows.width + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = rows.dot(weights[:-1]) + weights[-1]
        residual = (sigmoid(margin) - labels) * importance
        slope = np.append(rows.dot_transposed(residual) + penalty * weights[:-1], residual.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], weights[-1]


def fit_calibration(margins, labels, steps=100):
    """Slope and offset that turn margins into probabilities (Platt's method with smoothed targets)."""
    margins, labels = np.asarray(margins, float), np.asarray(labels, float)
    positive, negative = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale = max(np.abs(margins).max(initial=0), 1e-9)
    x = np.column_stack([margins / scale, np.ones_like(margins)])
    a = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ a)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (p - target) + 1e-6 * a)
        a -= move / max(1.0, np.abs(move).max())
    return a[0] / scale, a[1]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
