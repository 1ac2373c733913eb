"""A cuckoo filter over 64-bit hashes for approximate membership tests with deletion support.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014. With four 16-bit fingerprints
(tags) per bucket, the false positive rate is at most about 1 in 8,000.
"""

from __future__ import annotations

import random

import numpy as np

_BUCKET_SLOTS = 4
_MAX_EVICTIONS = 500
_EMPTY = 0
_TAG_TYPE = "<u2"


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost a tag and must be rebuilt."""


class CuckooFilter:
    def __init__(self, slots: bytes):
        self._buckets = (
            np.frombuffer(slots, _TAG_TYPE).reshape(-1, _BUCKET_SLOTS).copy()
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with capacity for about twice as many."""
        num_buckets = 1 << (len(hashes) // 2).bit_length()
        while True:
            cuckoo_filter = cls(
                np.zeros(num_buckets * _BUCKET_SLOTS, _TAG_TYPE).tobytes()
            )
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, primary, alternate = self._places(hashes)
        slots = np.hstack([self._buckets[primary], self._buckets[alternate]])
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        rng = random.Random(0)
        for tag, primary, bucket in zip(
            *(array.tolist() for array in self._places(hashes))
        ):
            if self._replace(primary, _EMPTY, tag):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, _EMPTY, tag):
                    break
                slot = rng.randrange(_BUCKET_SLOTS)
                tag, self._buckets[bucket, slot] = int(self._buckets[bucket, slot]), tag
                bucket = self._other_bucket(bucket, tag)
            else:
                raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted hashes. Deleting any other hash may remove a colliding tag."""
        for tag, primary, alternate in zip(
            *(array.tolist() for array in self._places(hashes))
        ):
            if not (
                self._replace(primary, tag, _EMPTY)
                or self._replace(alternate, tag, _EMPTY)
            ):
                raise KeyError("a deleted hash was not in the filter")

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tags = (hashes & 0xFFFFFF) % 0xFFFF + 1
        primary = (hashes >> 24) & self._mask
        return tags, primary, self._other_bucket(primary, tags)

    def _other_bucket(self, bucket, tag):
        """Derive the alternate bucket from a bucket and tag, so relocation needs no original key."""
        return (bucket ^ (tag * 0x9E3779B1 >> 8)) & self._mask

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._buckets[bucket].tolist()
        if old_tag in tags:
            self._buckets[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags
