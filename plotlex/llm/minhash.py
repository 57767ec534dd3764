"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash uses one permutation per signature coordinate. Circulant MinHash uses only two: the
first removes any structure in the set, and the second is circularly shifted by one position per
coordinate. An element's values for all coordinates are therefore contiguous in memory.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plotlex.llm.batches import Texts
from plotlex.llm.words import (
    WHITESPACE_TO_SPACE,
    Words,
    combine_hashes,
    distinct,
    ngram_hashes,
    hash_slots,
)
from plotlex.llm.worker_memory import resident

# Shingles are hashed into a universe of this size only to compute signatures. A collision can add
# a false candidate, but candidates are verified against the full shingle sets.
UNIVERSE_SIZE = 1 << 22

_ELEMENT_BATCH_SIZE = 512


def shingle_sets(texts: Texts, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``n_words`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words([text.lower() for text in texts], WHITESPACE_TO_SPACE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, n_words)
    return [
        (
            distinct(shingles[start : end - n_words + 1])
            if end - start >= n_words
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds)
    ]


def minhash_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute the circulant MinHash signature of a shingle set.

    Coordinate ``k`` is the set's minimum under the second permutation shifted by ``k``.
    """
    first, shifted = permutations(length)
    positions = first[hash_slots(shingles, UNIVERSE_SIZE)]
    signature = np.full(length, UNIVERSE_SIZE, np.int32)
    for start in range(0, len(positions), _ELEMENT_BATCH_SIZE):
        np.minimum(
            signature,
            shifted[positions[start : start + _ELEMENT_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


@resident
def permutations(n_shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second with one column per shift."""
    rng = np.random.default_rng(0)
    first, second = (
        rng.permutation(np.arange(UNIVERSE_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: n_shifts - 1]]), n_shifts
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are candidates if their signatures match in any band."""

    bands: int
    rows: int

    @classmethod
    def reaching(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false-negative rate at ``similarity`` is at most ``miss_rate``.

        Rows per band are chosen so that such a pair matches a band with probability of about 0.2.
        """
        similarity = min(similarity, 0.95)
        rows = max(int(math.log(0.2) / math.log(similarity)), 1)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows))), rows
        )

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return 64-bit bucket keys, with one row per set and one column per band."""
        signatures = np.array(
            [minhash_signature(shingles, self.bands * self.rows) for shingles in sets],
            np.uint64,
        )
        band_indices = np.tile(np.arange(self.bands, dtype=np.uint64), len(sets))
        keys = combine_hashes([band_indices, *signatures.reshape(-1, self.rows).T])
        return keys.view(np.int64).reshape(-1, self.bands)
