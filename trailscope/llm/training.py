"""Bounded samples of labelled documents to fit classifiers on, and their calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, use: Column, rows: int) -> DataFrame:
    """(doc_id, text, label, weight) of up to ``rows`` documents of each label for which ``use`` holds.

    Rows are taken by a hash of ``doc_id``, the same each time.  ``weight`` is how many
    labelled documents each stands for.  The ids taken are broadcast: at most 2 * ``rows``.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(use & F.col("label").isin(0, 1))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    taken = None
    for value, count in sorted(counts.items()):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(rows).withColumn(
            "weight", F.lit(count / min(count, rows)))
        taken = part if taken is None else taken.union(part)
    if taken is None:
        taken = known.withColumn("weight", F.lit(1.0)).limit(0)
    return documents.select("doc_id", "text").join(F.broadcast(taken), "doc_id")


def calibrate(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and offset that turn a score into the log odds of label 1.

    The targets are drawn in from 0 and 1 as Platt proposes, so that a clean
    separation does not lead to endless slopes.
    """
    if len(score) == 0:
        return 0.0, 0.0
    ones, zeros = weight[label == 1].sum(), weight[label == 0].sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([score, np.ones(len(score))], axis=1)
    line = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (target - p)) - 1e-3 * line
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line = line + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return max(0.0, float(line[0])), float(line[1])


def linear_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, by Newton steps; ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    line = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ line) < 1
        a = x[inside] * (cost * weight[inside])[:, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, line, atol=1e-7):
            break
        line = (line + new) / 2 if _ > 10 else new
    return line[:-1], float(line[-1])
