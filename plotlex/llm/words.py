"""Vectorised tokenisation of text batches into arrays of 64-bit word and n-gram hashes."""

import re
import string

import numpy as np
import xxhash

from plotlex.llm.batches import Texts

_WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()

# Byte translation tables that map word separators to spaces.
WHITESPACE_TO_SPACE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
PUNCTUATION_TO_SPACE = WHITESPACE_TO_SPACE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)

# Matches UTF-8 encoded Latin-1 symbols (U+00A0 to U+00BF) and general punctuation (U+2000 to U+203F).
_UNICODE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]")

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Hashing is vectorised for words of up to this many bytes; the rare longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 32


def fold(text: bytes) -> bytes:
    """Lower-case text in any script, and replace typographic quotes and dashes with spaces."""
    if text.isascii():
        return text.lower()
    text = text.decode(errors="replace").lower().encode()
    return (
        _UNICODE_PUNCTUATION.sub(b" ", text)
        if b"\xc2" in text or b"\xe2" in text
        else text
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    combined = np.zeros(len(hash_arrays[0]), np.uint64)
    for hashes in hash_arrays:
        combined = combined * _GOLDEN_RATIO + hashes
    return mix64(combined)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, indexed by its first word."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    return combine_hashes([hashes[offset : offset + n_ngrams] for offset in range(n)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def hash_slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map each hash to a slot in a hash table. ``size`` must be a power of two."""
    return (hashes & np.uint64(size - 1)).astype(np.intp)


class Words:
    """A batch of texts as one flat word sequence; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Texts, separators: bytes):
        self._joined = b" ".join([b"", *texts, b" " * 8]).translate(separators)
        self.data = np.frombuffer(self._joined, np.uint8)
        in_word = self.data != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(t) + 1 for t in texts)])
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a hash of each whole word."""
        hashes = mix64(self.heads() + self.lengths.astype(np.uint64) * _GOLDEN_RATIO)
        long_idx = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[long_idx] - offset
            chunks = self._eight_bytes(self.starts[long_idx] + offset, remaining)
            hashes[long_idx] = mix64(hashes[long_idx] + chunks)
            long_idx = long_idx[remaining > 8]
        for word_idx, start, length in zip(
            long_idx, self.starts[long_idx], self.lengths[long_idx]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self._joined[start : start + length]
            )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self._joined) - 7, "<u8", self._joined, strides=(1,)
        )
        return sliding_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


class KeySet:
    """Sorted distinct hashes, with a bitmap prefilter that rejects most non-members in one lookup."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._seen = np.zeros(1 << min((32 * len(keys)).bit_length(), 24), bool)
        self._seen[hash_slots(keys, len(self._seen))] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``hashes``, and its corresponding index in ``keys``."""
        candidate_idx = np.flatnonzero(self._seen[hash_slots(hashes, len(self._seen))])
        key_idx = np.minimum(
            np.searchsorted(self.keys, hashes[candidate_idx]), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], key_idx[is_match]
