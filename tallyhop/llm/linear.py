"""Sparse logistic regression on binary hashed features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


class Rows:
    """Binary sparse rows: each row is an array of distinct feature numbers."""

    def __init__(self, features: list[np.ndarray], size: int):
        self.lengths = np.array([len(f) for f in features])
        self.index = np.concatenate([*features, np.empty(0, np.int32)])
        self.size = size
        self._starts = np.concatenate(([0], np.cumsum(self.lengths)))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weights' sum over each row's features."""
        totals = np.concatenate(([0.0], np.cumsum(weights[self.index], dtype=np.float64)))
        return totals[self._starts[1:]] - totals[self._starts[:-1]]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Each feature's sum of the values of the rows that have it."""
        return np.bincount(self.index, np.repeat(values, self.lengths), self.size)


def fit(rows: Rows, labels: np.ndarray, feature_scale: np.ndarray, row_scale: np.ndarray,
        penalty: float = 1.0, steps: int = 60) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression by L-BFGS; returns weights per feature and a bias.

    A feature's value in a row is ``feature_scale * row_scale``; the weights
    returned include the feature's scale.
    """

    def loss(point):
        margin = rows.sums(point[:-1] * feature_scale) * row_scale + point[-1]
        wrong = sigmoid(margin) - labels
        slope = np.append(rows.spread(wrong * row_scale) * feature_scale + penalty * point[:-1], wrong.sum())
        value = np.logaddexp(0, margin).sum() - labels @ margin + 0.5 * penalty * (point[:-1] @ point[:-1])
        return value, slope

    point = np.zeros(rows.size + 1)
    value, slope = loss(point)
    memory: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, stack = slope.copy(), []
        for s, y in reversed(memory):
            a = (s @ way) / (s @ y)
            way -= a * y
            stack.append(a)
        if memory:
            s, y = memory[-1]
            way *= (s @ y) / (y @ y)
        else:
            way /= max(1.0, np.linalg.norm(way))
        for (s, y), a in zip(memory, reversed(stack), strict=True):
            way += (a - (y @ way) / (s @ y)) * s
        step = 1.0
        while step > 1e-6:
            after = point - step * way
            new_value, new_slope = loss(after)
            if new_value <= value - 1e-4 * step * (slope @ way):
                break
            step /= 2
        else:
            break
        if (after - point) @ (new_slope - slope) > 1e-12:
            memory = [*memory[-7:], (after - point, new_slope - slope)]
        done = value - new_value < 1e-6 * abs(value)
        point, value, slope = after, new_value, new_slope
        if done:
            break
    return point[:-1] * feature_scale, float(point[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """At most about ``most_rows`` labelled documents (text, label), chosen by a hash of doc_id.

    They come in one partition, in an order fixed by their ids and texts, so that
    a model fitted on them does not depend on how the table is stored. The sampled
    labels are few whatever the size of the tables, so they are broadcast and
    only their texts are shuffled.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id"), F.col(label).cast("int").alias("label")
    ).dropDuplicates(["doc_id"])
    share = most_rows / max(usable.count(), most_rows)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "label")


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Platt scaling: slope and offset that turn margins into probabilities (Newton's method)."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])
    point = np.array([0.0, np.log((good + 1) / (bad + 1))])
    for _ in range(steps):
        p = sigmoid(inputs @ point)
        curve = (inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, inputs.T @ (p - target))
        point -= np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-8:
            break
    return float(point[0]), float(point[1])
