"""Cuckoo filter (Fan et al. 2014) for one hash partition of the digest index."""

from typing import Self

import numpy as np
from numpy.typing import ArrayLike

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 256
_MAX_EVICTIONS = 200
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Eviction chains grow long above this load factor, so exceeding it counts as an overflow.
_MAX_LOAD_FACTOR = 0.9


class CuckooFilter:
    """A set of integer keys stored as 16-bit fingerprints, each in one of two four-slot buckets.

    There are no false negatives, and the false positive rate is at most about 1 in 8,000. Each
    bucket is a row of the table, and empty slots hold 0. Methods accept a single key or an array of
    keys, which must be non-negative.
    """

    def __init__(
        self, slots: bytes = bytes(2 * _SLOTS_PER_BUCKET * _INITIAL_BUCKETS)
    ) -> None:
        self._rows = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        self._row_mask = len(self._rows) - 1

    def __bytes__(self) -> bytes:
        return self._rows.tobytes()

    def __contains__(self, key: int) -> bool:
        return self.holds(key).item()

    def holds(self, keys: ArrayLike) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        fingerprints, buckets, alt_buckets = self._locate(keys)
        candidates = np.hstack(
            [self._rows.take(buckets, axis=0), self._rows.take(alt_buckets, axis=0)]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: ArrayLike) -> bool:
        """Insert distinct keys, returning ``False`` on overflow.

        An overflow loses keys, so rebuild the filter with :meth:`resized`. All pending fingerprints
        are relocated together. When several target the same occupied slot, one evicts the existing
        entry and the rest move to their alternate buckets.
        """
        fingerprints, buckets, _ = self._locate(keys)
        slots = self._rows.ravel()
        if np.count_nonzero(slots) + len(fingerprints) > _MAX_LOAD_FACTOR * len(slots):
            return False
        for attempt in range(_MAX_EVICTIONS + 1):
            is_pending = ~self._replace(
                buckets, np.zeros_like(fingerprints), fingerprints
            )
            if not is_pending.any():
                return True
            fingerprints = fingerprints[is_pending]
            buckets = buckets[is_pending]
            # Try both candidate buckets before evicting.
            if attempt:
                target_slots = (
                    buckets * _SLOTS_PER_BUCKET
                    + (fingerprints + attempt) % _SLOTS_PER_BUCKET
                )
                victim_slots, first_idx = np.unique(target_slots, return_index=True)
                fingerprints[first_idx], slots[victim_slots] = (
                    slots[victim_slots],
                    fingerprints[first_idx],
                )
            buckets = self._other_rows(buckets, fingerprints)
        return False

    def delete(self, keys: ArrayLike) -> None:
        """Delete previously inserted keys. Any other key could remove a colliding fingerprint."""
        fingerprints, buckets, alt_buckets = self._locate(keys)
        empty = np.zeros_like(fingerprints)
        not_found = ~self._replace(buckets, fingerprints, empty)
        self._replace(alt_buckets[not_found], fingerprints[not_found], empty[not_found])

    def resized(self, keys: ArrayLike) -> Self:
        """Return a new filter, at least twice as large, containing the given distinct keys.

        The keys are required because fingerprints alone cannot be rehashed into a larger table.
        """
        larger = type(self)(bytes(2 * self._rows.nbytes))
        return larger if larger.insert(keys) else larger.resized(keys)

    def _locate(self, keys: ArrayLike) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.array(keys, np.uint64, ndmin=1)
        fingerprints = (keys % 0xFFFF + 1).astype(np.uint16)
        buckets = (keys * _HASH_MULTIPLIER >> 40).astype(np.int64) & self._row_mask
        return fingerprints, buckets, self._other_rows(buckets, fingerprints)

    def _other_rows(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        hashes = (fingerprints.astype(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
            np.int64
        )
        return (buckets ^ hashes) & self._row_mask

    def _replace(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one ``old`` value with ``new`` in each given bucket and return a success mask.

        Requests for the same bucket and value are assigned successive occurrences of that value.
        """
        requests = buckets << 16 | old
        order = np.argsort(requests)
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.arange(len(order)) - np.searchsorted(
            requests[order], requests[order]
        )
        matches = self._rows.take(buckets, axis=0) == old[:, None]
        is_assigned = matches & (matches.cumsum(axis=1) == ranks[:, None] + 1)
        request_idx, slot_idx = np.nonzero(is_assigned)
        self._rows[buckets[request_idx], slot_idx] = new[request_idx]
        return is_assigned.any(axis=1)
