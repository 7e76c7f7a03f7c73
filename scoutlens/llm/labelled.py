"""Labelled documents for the text classifiers: folds, bounded training samples, calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from a checksum of its id written as text; NULL ids are in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Text and label (0 or 1) of at most ``rows`` labelled documents, picked by a hash of their ids.

    Labels that are NULL or neither 0 nor 1 don't count. Only the picked ids,
    never more than ``rows``, are sent to the tasks that read the texts.
    """
    picked = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1 (Platt's smoothed targets, Newton steps)."""
    ones, zeros = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    scale = max(float(np.std(margins)), 1e-9)
    x = np.column_stack([margins / scale, np.ones(len(margins))])
    fit = np.zeros(2)

    def loss(fit):
        p = np.clip(sigmoid(x @ fit), 1e-12, 1 - 1e-12)
        return -(targets * np.log(p) + (1 - targets) * np.log(1 - p)).sum()

    for _ in range(100):
        p = sigmoid(x @ fit)
        slope = x.T @ (p - targets)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), slope)
        size = 1.0
        while loss(fit - size * step) > loss(fit) and size > 1e-6:
            size /= 2
        fit = fit - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return fit[0] / scale, fit[1]
