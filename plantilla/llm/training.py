"""Shared classifier utilities: size-bounded sampling of labelled documents and probability calibration."""

from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from plantilla.llm.corpus import texts

_NEWTON_STEPS = 100


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    persist: Callable,
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    Returns ``doc_id``, ``text``, ``label`` and a pseudorandom sort key, ``order``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an id with both resolves to 1.
    Texts are deduplicated, keeping the label of the lowest ``doc_id``.
    """
    doc_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = (
        texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("order", xxhash64("text"))
    )
    duplicate_rank = row_number().over(Window.partitionBy("order").orderBy("doc_id"))
    sample = sample.withColumns({"copy": duplicate_rank, "bytes": octet_length("text")})
    sample = persist(sample.where((col("copy") == 1) & (col("bytes") <= max_bytes)))
    sizes = sample.select("order", "bytes").orderBy("order").take(max_examples)
    keys_in_budget = [
        row.order
        for row, total in zip(sizes, accumulate(row.bytes for row in sizes))
        if total <= max_bytes
    ]
    return sample.where(
        col("order") <= keys_in_budget[-1] if keys_in_budget else lit(False)
    ).drop("copy", "bytes")


class Calibration(NamedTuple):
    """Platt scaling: a logistic function that maps raw scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration on held-out scores.

        Platt's smoothed targets keep the coefficients finite when the classes are separable. The result predicts 0.5
        if there are no examples, and the smoothed class prior if only one class is present.
        """
        n_positive = int(labels.sum())
        n_negative = len(labels) - n_positive
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design_matrix = np.column_stack((scores, np.ones(len(scores))))

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (np.logaddexp(0, logits) - targets * logits).sum()

        weights = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
        for _ in range(_NEWTON_STEPS if n_positive and n_negative else 0):
            probs = cls(*weights).probabilities(scores)
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
            while loss(weights - step) > loss(weights):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*weights.tolist())

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))
