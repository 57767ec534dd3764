"""Cuckoo filter (Fan et al., 2014): compact approximate set membership with deletion.

Each key is stored as a 16-bit fingerprint in one of two buckets. There are no false negatives, and
the false positive rate is about 1 in 10,000. Only keys that were inserted may be deleted.
"""

from collections.abc import Sequence

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """A filter for distinct, uniformly hashed 64-bit keys, using their top 16 and lowest bits."""

    def __init__(self, content: bytes):
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: Sequence[int]) -> "CuckooFilter":
        """Build a filter containing ``keys``, with capacity for about twice as many."""
        n_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while not all(
            map(
                (cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))).insert,
                keys,
            )
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def insert(self, key: int) -> bool:
        """Insert a key. On failure the filter is too full, has lost a key and must be rebuilt."""
        fingerprint, bucket = self._home(key)
        if self._swap(bucket, 0, fingerprint):
            return True
        for kick in range(_MAX_KICKS):
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, 0, fingerprint):
                return True
            slot = (fingerprint + kick) % _SLOTS_PER_BUCKET
            self._buckets[bucket, slot], fingerprint = fingerprint, int(
                self._buckets[bucket, slot]
            )
        return False

    def delete(self, key: int) -> None:
        """Remove a previously inserted key."""
        fingerprint, bucket = self._home(key)
        if not (
            self._swap(bucket, fingerprint, 0)
            or self._swap(self._other(bucket, fingerprint), fingerprint, 0)
        ):
            raise KeyError(key)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned 64-bit key for membership. False means it is definitely absent."""
        fingerprints, buckets = self._home(keys)
        candidates = np.hstack(
            [self._buckets[buckets], self._buckets[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def _home(self, key):
        """Return the fingerprint (never 0, which marks an empty slot) and the primary bucket."""
        return (key >> 48) % 0xFFFF + 1, key % len(self._buckets)

    def _other(self, bucket, fingerprint):
        """Return a fingerprint's alternate bucket, computed from either bucket without the key."""
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) % len(self._buckets)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints
