"""Shared classifier training utilities: holdout folds, bounded sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``(draw, label, text)`` for at most ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Rows with other labels or null ids are dropped,
    and conflicting labels resolve to 1. If an id has several texts, the one that sorts first is used.
    """
    valid_labels = labels.filter(
        F.col("label").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").filter(F.col("text") != "")
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("draw", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Parameters are updated in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = learning_rate, 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
