"""Text quality classifier: a calibrated two-layer network over pooled random-indexing word vectors.

In random indexing (Kanerva, Kristofersson and Holst, 2000) each word has a fixed sparse index
vector of +1 and -1, and its context vector is the sum of its neighbours' index vectors over the
whole corpus. This takes a single counting pass and no matrix factorisation. Words are hashed into a
fixed-size table, so every word has a vector and the model does not grow with the vocabulary.
"""

import string
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from plotlex.llm.batches import Texts, add_columns, aggregate_counters
from plotlex.llm.training import Adam, labelled_sample, sigmoid
from plotlex.llm.words import WHITESPACE_TO_SPACE, Words, combine_hashes, hash_slots

_WORD_SLOTS, _SHAPE_SLOTS = 1 << 15, 1 << 12
_DIMENSIONS = 32
_INDEX_SIGNS = (1, -1, 1, -1)

# Mean semantic and shape vectors, then adjacent-word similarity, the squared norm of the mean
# semantic vector, and log word count.
_N_FEATURES = 2 * _DIMENSIONS + 3

# Total standard deviation of the semantic and shape inputs after scaling; other inputs have 1.
# Semantic features mostly encode language and topic, which a small training set could overfit.
_MEANING_SPREAD, _SHAPE_SPREAD = 1, 3

# Number of words pooled per batch in a long text.
_POOLING_BATCH_SIZE = 1 << 14

# Character class of each byte, used for word shapes. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASSES[[*string.digits.encode()]] = ord("0")

_HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH = 128
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network trained on them."""

    vectors: np.ndarray
    network: "Network"

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the calibrated probability of label 1, computed from the full text only.

        Null texts and texts without words score 0. Rows are scored independently, regardless of id
        or length. Other columns are preserved, and empty input yields empty output.
        """

        def score_batch(texts: Texts) -> list[np.ndarray]:
            features = pool_features(texts, self.vectors)
            return [
                np.where(features[:, -1] > 0, self.network.probabilities(features), 0.0)
            ]

        return add_columns(docs, score_batch, "score double")


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on ``labels``.

    ``labels`` has columns ``doc_id`` and ``label``. Training uses at most ``max_examples`` labelled
    documents; see :func:`labelled_sample`. If there are none, every text with words scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    examples = add_columns(
        labelled_sample(docs, labels, max_examples),
        lambda texts: [[row.tobytes() for row in pool_features(texts, vectors)]],
        "features binary",
    )
    table = examples.select("draw", "label", "features").toArrow().sort_by("draw")
    features = np.frombuffer(b"".join(table["features"].to_pylist())).reshape(
        -1, _N_FEATURES
    )
    has_words = features[:, -1] > 0
    return QualityModel(
        vectors, Network(features[has_words], table["label"].to_numpy()[has_words])
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return a unit vector per word slot: its context vector over ``docs`` plus its index vector.

    The component common to all contexts is projected out, as it does not distinguish between words.
    """
    counts = aggregate_counters(
        docs, _accumulate_contexts, _WORD_SLOTS * _DIMENSIONS
    ).reshape(-1, _DIMENSIONS)
    common = _normalize_rows(counts.sum(axis=0, keepdims=True).astype(float))
    contexts = _normalize_rows(counts - counts @ common.T * common)
    return _normalize_rows(contexts + _index_vectors(_WORD_SLOTS)).astype(np.float32)


def pool_features(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors of each text into one feature row, all zeros if it has no words.

    Each word vector is concatenated with the index vector of the word's shape, so that case and
    punctuation contribute even for out-of-vocabulary words.
    """
    words = Words(texts, WHITESPACE_TO_SPACE)
    word_slots = hash_slots(words.hashes(), _WORD_SLOTS)
    shape_slots = _word_shape_slots(words)
    features = np.zeros((len(texts), _N_FEATURES))
    for row, (text_start, text_end) in zip(features, pairwise(words.bounds)):
        semantic = row[:_DIMENSIONS]
        shape = row[_DIMENSIONS : 2 * _DIMENSIONS]
        for start in range(text_start, text_end, _POOLING_BATCH_SIZE):
            stop = min(start + _POOLING_BATCH_SIZE, text_end)
            batch_with_next = vectors[word_slots[start : min(stop + 1, text_end)]]
            ones = np.ones(stop - start, np.float32)
            semantic += ones @ batch_with_next[: stop - start]
            shape += ones @ _index_vectors(_SHAPE_SLOTS)[shape_slots[start:stop]]
            row[-3] += np.vdot(batch_with_next[:-1], batch_with_next[1:])
        row /= max(text_end - text_start, 1)
        row[-2:] = semantic @ semantic, np.log1p(text_end - text_start)
    return features


class Network:
    """A network with one ReLU hidden layer and a temperature-scaled sigmoid output.

    Every fifth example is held out of training to calibrate the temperature (Guo et al., 2017).
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        self._inner = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        self._inner_bias, self._outer = np.zeros((2, _HIDDEN_UNITS))
        self._outer_bias = np.zeros(1)
        self._centre = 0.0
        self._scale = 1.0
        self.temperature = 1.0
        if len(labels):
            self._centre = features.mean(axis=0)
            self._scale = _feature_scales(features)
            held_out = np.arange(len(labels)) % 5 == 4
            self._train(features[~held_out], labels[~held_out], rng)
            self.temperature = fit_temperature(
                self.logits(features[held_out]), labels[held_out]
            )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        # Round because the last digits of a matrix product depend on the other rows in the batch.
        return sigmoid(self.logits(features) / self.temperature).round(10)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self._centre) / self._scale
        hidden = np.maximum(inputs @ self._inner + self._inner_bias, 0)
        return inputs, hidden, hidden @ self._outer + self._outer_bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        optimiser = Adam(
            [self._inner, self._inner_bias, self._outer, self._outer_bias], 0.005
        )
        for batch in rng.integers(len(labels), size=(_STEPS, _BATCH)):
            inputs, hidden, logits = self._forward(features[batch])
            logit_grad = (sigmoid(logits) - labels[batch]) / _BATCH
            hidden_grad = np.outer(logit_grad, self._outer) * (hidden > 0)
            optimiser.step(
                inputs.T @ hidden_grad + _WEIGHT_DECAY * self._inner,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad + _WEIGHT_DECAY * self._outer,
                logit_grad.sum(keepdims=True),
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling, so a small, perfectly classified sample does not make
    the model overconfident.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _feature_scales(features: np.ndarray) -> np.ndarray:
    """Return the scaling divisor per feature. All dimensions of a pooled vector share a divisor."""
    scales = features.std(axis=0) + 1e-3
    semantic_scales, shape_scales, _ = np.split(scales, [_DIMENSIONS, 2 * _DIMENSIONS])
    semantic_scales[:] = np.linalg.norm(semantic_scales) / _MEANING_SPREAD
    shape_scales[:] = np.linalg.norm(shape_scales) / _SHAPE_SPREAD
    return scales


def _accumulate_contexts(texts: Texts, table: np.ndarray) -> None:
    words = Words(texts, WHITESPACE_TO_SPACE)
    word_slots = hash_slots(words.hashes(), _WORD_SLOTS)
    same_text = np.diff(words.owners()) == 0
    left = word_slots[:-1][same_text]
    right = word_slots[1:][same_text]
    for word, neighbour in ((left, right), (right, left)):
        row_offset = word * _DIMENSIONS
        for dimensions, sign in zip(_index_dimensions(_WORD_SLOTS), _INDEX_SIGNS):
            np.add.at(table, row_offset + dimensions[neighbour], sign)


def _word_shape_slots(words: Words) -> np.ndarray:
    """Hash each word's shape to a slot: its first and last byte classes and whether it is short."""
    last_positions = words.starts + words.lengths - 1
    byte_classes = [
        _BYTE_CLASSES[words.data[positions]]
        for positions in (words.starts, last_positions)
    ]
    return hash_slots(
        combine_hashes([*byte_classes, (words.lengths > 3).astype(np.uint64)]),
        _SHAPE_SLOTS,
    )


@cache
def _index_dimensions(n_slots: int) -> np.ndarray:
    """Return the dimension that holds each of ``_INDEX_SIGNS`` in each slot's index vector."""
    sort_keys = np.random.default_rng(n_slots).random((_DIMENSIONS, n_slots))
    return sort_keys.argsort(axis=0)[: len(_INDEX_SIGNS)].copy()


@cache
def _index_vectors(n_slots: int) -> np.ndarray:
    vectors = np.zeros((n_slots, _DIMENSIONS), np.float32)
    np.put_along_axis(vectors, _index_dimensions(n_slots).T, _INDEX_SIGNS, axis=1)
    return _normalize_rows(vectors)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
