"""Toxicity scoring of deobfuscated text.

Each text is first restored by :mod:`plotlex.llm.deobfuscation`, then scored by logistic regression
over cues: word and prefix features learned from labelled documents. All weights are non-negative,
so padding abusive content with harmless text cannot cancel it out.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotlex.llm.batches import Texts, add_columns, aggregate_counters, flat_map_texts
from plotlex.llm.deobfuscation import Decoder, deobfuscate, fit_character_model
from plotlex.llm.training import Adam, labelled_sample, sigmoid
from plotlex.llm.words import PUNCTUATION_TO_SPACE, KeySet, Words, mix64
from plotlex.sources.scratch import Stored

# Byte lengths of the word prefixes used as language-independent stems.
_STEM_BYTES = (4, 5, 6, 7, 8)

# Limits as multiples of max_cues: candidate features counted, and matrix entries collected to fit.
_CANDIDATES_PER_CUE, _ENTRIES_PER_CUE = 25, 100

# A cue's count is divided by this floor plus this multiple of its expected count in clean text.
_FLOOR, _CHANCE_MULTIPLE = 0.3, 30

_STEPS = 300
_L1_PENALTY = 0.05
_L2_PENALTY = 0.005


@dataclass(frozen=True)
class Cues:
    """Word and stem hashes, with the frequency of each per byte of clean text."""

    hashes: KeySet
    clean_rates: np.ndarray

    def only(self, selection: np.ndarray) -> "Cues":
        return Cues(KeySet(self.hashes.keys[selection]), self.clean_rates[selection])

    def evidence(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text, cue, strength)`` arrays.

        Cues that also occur in clean text are down-weighted in long texts.
        """
        rows, cues, counts = _feature_postings(texts, self.hashes)
        expected = (
            np.array([len(text) for text in texts])[rows] * self.clean_rates[cues]
        )
        return rows, cues, np.log1p(counts / (_FLOOR + _CHANCE_MULTIPLE * expected))


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, and a logistic regression weight for each cue."""

    characters: np.ndarray
    cues: Cues
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, based only on the full deobfuscated text.

        Texts without cues, including null and empty ones, get the minimum score. Rows are scored
        independently, regardless of id or length. Other columns are preserved, and empty input
        produces empty output.
        """

        def predict_proba(texts: Texts) -> list[np.ndarray]:
            rows, cues, strengths = self.cues.evidence(
                Decoder.of(self.characters).restore(texts)
            )
            weighted_sums = np.bincount(
                rows, self.weights[cues] * strengths, len(texts)
            )
            return [sigmoid(weighted_sums + self.bias)]

        return add_columns(docs, predict_proba, "score double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the cue weights on ``labels``.

    ``labels`` has ``doc_id`` and ``label``. At most ``max_examples`` are sampled (see
    :func:`labelled_sample`) and then deduplicated by text. Weights are fitted for up to ``max_cues``
    of the most discriminative features, and most end up zero. Without toxic examples the model has
    no cues, and every score is below 0.5.
    """
    char_model = fit_character_model(docs)
    sample = labelled_sample(docs, labels, max_examples)
    deduped = sample.groupBy("text").agg(
        F.min("draw").alias("draw"), F.max("label").alias("label")
    )
    is_toxic = F.col("label") == 1
    examples = Stored(
        deobfuscate(deduped, char_model).selectExpr(
            "draw", "label", "restored AS text"
        ),
        toxic=F.count_if(is_toxic),
        clean=F.count_if(~is_toxic),
        clean_bytes=F.sum(F.when(~is_toxic, F.octet_length("text"))),
    )
    cues, log_ratios = _select_candidate_features(examples, max_cues)
    weights, bias = _fit_weights(examples, cues, log_ratios)
    examples.discard()
    return ToxicityModel(char_model, cues.only(weights > 0), weights[weights > 0], bias)


def _select_candidate_features(
    examples: Stored, max_cues: int
) -> tuple[Cues, np.ndarray]:
    """Select features that occur in multiple toxic examples and few clean ones.

    Returns the features and the log of each one's smoothed toxic-to-clean document frequency ratio,
    adjusted for class size.
    """
    toxic, clean = (examples.rows.filter(F.col("label") == label) for label in (1, 0))
    batch_counts = flat_map_texts(
        toxic, _document_frequencies, "feature bigint, n bigint", []
    )
    totals = batch_counts.groupBy("feature").agg(F.sum("n").alias("n")).filter("n > 1")
    table = (
        totals.orderBy(F.desc("n"), "feature")
        .limit(_CANDIDATES_PER_CUE * max_cues)
        .toArrow()
    )
    features, order = np.unique(
        table["feature"].to_numpy().view(np.uint64), return_index=True
    )
    toxic_counts = table["n"].to_numpy()[order]
    candidates = KeySet(features)

    def count_candidates(texts: Texts, counters: np.ndarray) -> None:
        np.add.at(counters, _feature_postings(texts, candidates)[1], 1)

    clean_counts = aggregate_counters(clean, count_candidates, len(features))
    stats = examples.measures
    log_ratios = np.log(
        (toxic_counts + 1)
        / (clean_counts * stats["toxic"] / max(stats["clean"], 1) + 1)
    )
    top = np.argsort(-log_ratios, kind="stable")[:max_cues]
    within_budget = (
        np.cumsum(toxic_counts[top] + clean_counts[top]) <= _ENTRIES_PER_CUE * max_cues
    )
    selected = np.sort(top[within_budget & (log_ratios[top] > 1)])
    return (
        Cues(candidates, clean_counts / (stats["clean_bytes"] or 1)).only(selected),
        log_ratios[selected],
    )


def _fit_weights(
    examples: Stored, cues: Cues, log_ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a sparse, non-negative logistic regression and return its weights and bias.

    Cues with higher ``log_ratios`` are regularised less, so discriminative cues explain the toxic
    examples and words that occur in them only incidentally get zero weight.
    """
    entries = flat_map_texts(
        examples.rows, cues.evidence, "cue bigint, strength double", ["draw", "label"]
    )
    ordered = entries.toArrow().sort_by([("draw", "ascending"), ("cue", "ascending")])
    example_ids, labels, columns, strengths = (
        column.to_numpy() for column in ordered.columns
    )
    _, first_idx, rows = np.unique(example_ids, return_index=True, return_inverse=True)

    # Examples without cues collapse into one weighted row per class, with a weak prior for "clean".
    n_clean = examples.measures["clean"] + 1
    n_toxic = examples.measures["toxic"] + 0.5
    n_without_cues = np.array([n_clean, n_toxic]) - np.bincount(
        labels[first_idx], minlength=2
    )
    targets = np.r_[labels[first_idx], 0, 1]
    sample_weights = np.r_[np.ones(len(first_idx)), n_without_cues]

    scale = (log_ratios / log_ratios.max(initial=1)) ** 2
    weights = np.zeros(len(log_ratios))
    bias = np.log([n_toxic / n_clean])
    optimiser = Adam([weights, bias], 0.2)
    for _ in range(_STEPS):
        logits = (
            np.bincount(rows, (weights * scale)[columns] * strengths, len(targets))
            + bias
        )
        errors = (sigmoid(logits) - targets) * sample_weights
        gradient = (
            np.bincount(columns, errors[rows] * strengths, len(log_ratios)) * scale
        )
        optimiser.step(
            gradient + _L1_PENALTY + _L2_PENALTY * weights, errors.sum(keepdims=True)
        )
        np.maximum(weights, 0, out=weights)
    return weights * scale, float(bias[0])


def _extract_features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(text index, hash)`` arrays for whole words and for each stem length."""
    words = Words(texts, PUNCTUATION_TO_SPACE)
    text_idx, prefixes = words.owners(), words.heads()
    features = [(text_idx, words.hashes())]
    for stem_bytes in _STEM_BYTES:
        long_idx = np.flatnonzero(words.lengths > stem_bytes)
        features.append(
            (
                text_idx[long_idx],
                mix64(prefixes[long_idx] << np.uint64(64 - 8 * stem_bytes)),
            )
        )
    return features


def _feature_postings(
    texts: Texts, cues: KeySet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(text index, cue index, count)`` arrays for the cues found in the texts."""
    stride, pair_keys = max(len(cues.keys), 1), []
    for text_idx, hashes in _extract_features(texts):
        match_idx, cue_idx = cues.find(hashes)
        pair_keys.append(text_idx[match_idx] * stride + cue_idx)
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    return *np.divmod(unique_keys, stride), counts


def _document_frequencies(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's document frequency in the batch, with all rows assigned to text 0."""
    text_idx, hashes = map(np.concatenate, zip(*_extract_features(texts)))
    _, first_idx = np.unique(
        hashes + mix64(text_idx.astype(np.uint64)), return_index=True
    )
    features, counts = np.unique(hashes[first_idx], return_counts=True)
    return np.zeros_like(counts), features.view(np.int64), counts
