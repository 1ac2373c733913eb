"""Near-neighbour search for unit vectors using LSH collision counts on sorted random projections.

The Gaussian projections of two vectors at distance ``d`` differ by a normal variable with standard
deviation ``d``. They collide if one falls in a window centred on the other (Huang et al.,
"Query-Aware Locality-Sensitive Hashing", 2015). The collision count is therefore binomial, which
determines the highest count threshold that still meets a target recall.

A window is a contiguous range of a sorted projection, so its rows are the difference of two
prefixes. Prefixes are stored as bitsets, so lookup cost is independent of the window's row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import ceil, comb, sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

NUM_PROJECTIONS = 48
# Per-projection collision probability for a pair exactly at the similarity threshold.
_COLLISION_PROBABILITY = 0.7
# Projections are quantized to one byte in steps of 1/32. Quantization never loses a collision.
_STEPS_PER_UNIT = 32
_QUANTIZATION_LEVELS = 256
_MAX_COLLISIONS = 1 << 20


def compute_sketches(unit_vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.clip(
        np.floor(unit_vectors @ directions * _STEPS_PER_UNIT), -128, 127
    ).astype(np.int8)


class CollisionRule(NamedTuple):
    half_window: int
    min_count: int

    @classmethod
    def calibrated(cls, min_cosine: float, miss_rate: float) -> CollisionRule:
        """Return the strictest rule with a false negative rate <= ``miss_rate`` at ``min_cosine``."""
        prob = _COLLISION_PROBABILITY
        distance = sqrt(2 - 2 * min_cosine)
        half_window = distance * NormalDist().inv_cdf((1 + prob) / 2)
        binomial_cdf = accumulate(
            comb(NUM_PROJECTIONS, n) * prob**n * (1 - prob) ** (NUM_PROJECTIONS - n)
            for n in range(NUM_PROJECTIONS)
        )
        min_count = sum(
            cumulative_prob <= miss_rate for cumulative_prob in binomial_cdf
        )
        return cls(ceil(half_window * _STEPS_PER_UNIT), min_count)

    def candidates(
        self, queries: np.ndarray, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query and data row indices of sketch pairs with ``min_count`` or more collisions."""
        if not len(data):
            return
        prefixes, offsets = _build_projection_index(data)
        projection_idx = np.arange(NUM_PROJECTIONS)[:, None]
        centres = _to_projection_levels(queries)
        low = offsets[projection_idx, np.maximum(centres - self.half_window, 0)]
        high = offsets[
            projection_idx,
            np.minimum(centres + self.half_window + 1, _QUANTIZATION_LEVELS),
        ]
        batch_size = max(1, _MAX_COLLISIONS // data.size)
        counts = np.empty((len(queries), len(data)), np.uint8)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            windows = (
                prefixes[projection_idx, high[:, batch]]
                ^ prefixes[projection_idx, low[:, batch]]
            )
            collisions = np.unpackbits(windows.view(np.uint8), bitorder="little")
            batch_counts = collisions.reshape(*windows.shape[:2], -1).sum(
                axis=0, dtype=np.uint8
            )
            counts[batch] = batch_counts[:, : len(data)]
        yield np.nonzero(counts >= self.min_count)


def _to_projection_levels(sketches: np.ndarray) -> np.ndarray:
    """Transpose sketches to one row per projection and shift them to non-negative levels."""
    return np.ascontiguousarray(sketches.T, np.int16) + _QUANTIZATION_LEVELS // 2


def _build_projection_index(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted projection's prefix bitsets and its row count below each level."""
    projection_idx = np.arange(NUM_PROJECTIONS)[:, None]
    levels = _to_projection_levels(data)
    word_idx, bit_idx = np.divmod(np.argsort(levels, kind="stable"), 64)
    prefixes = np.zeros((NUM_PROJECTIONS, len(data) + 1, ceil(len(data) / 64)), "<i8")
    prefixes[projection_idx, np.arange(1, len(data) + 1), word_idx] = 1 << bit_idx
    np.bitwise_or.accumulate(prefixes, axis=1, out=prefixes)
    bin_idx = (projection_idx * (_QUANTIZATION_LEVELS + 1) + levels + 1).ravel()
    histogram = np.bincount(
        bin_idx, minlength=NUM_PROJECTIONS * (_QUANTIZATION_LEVELS + 1)
    )
    return prefixes, histogram.reshape(NUM_PROJECTIONS, -1).cumsum(axis=1)
