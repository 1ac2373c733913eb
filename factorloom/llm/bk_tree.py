"""A BK-tree over 64-bit fingerprints, with construction and search vectorized per level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from factorloom.llm.batches import index_ranges

BITS = 64
_NUM_DISTANCES = BITS + 1
_MAX_FRONTIER = 1 << 21


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree with nodes stored in breadth-first order.

    ``edges[i]`` encodes the edge into node ``i`` as ``65 * parent + distance``. Edges are sorted,
    so a node's children within a distance range are contiguous.
    """

    ids: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct fingerprints."""
        order = np.zeros(1, np.int64)
        edges = np.full(1, -1)
        pending = np.arange(1, len(ids))
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            distances = _hamming_distance(
                fingerprints[pending], fingerprints[order[parents]]
            )
            new_edges, first_idx, inverse = np.unique(
                parents * _NUM_DISTANCES + distances, True, True
            )
            parents = np.delete(len(order) + inverse, first_idx)
            order = np.append(order, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(ids[order], fingerprints[order], edges.astype(np.int32))

    def visit(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate (query index, node, distance) batches covering all pairs in ``radius``.

        By the triangle inequality, a subtree can contain a match only if its edge distance is
        within ``radius`` of the query's distance to the parent.
        """
        first_child = np.searchsorted(
            self.edges, np.arange(len(self.ids) * _NUM_DISTANCES + 1)
        )
        batch_size = max(1, _MAX_FRONTIER // len(self.ids))
        for start in range(0, len(queries), batch_size):
            query_idx = np.arange(start, min(start + batch_size, len(queries)))
            nodes = np.zeros_like(query_idx)
            while len(query_idx):
                distances = _hamming_distance(
                    queries[query_idx], self.fingerprints[nodes]
                )
                yield query_idx, nodes, distances
                low = first_child[
                    nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                ]
                high = first_child[
                    nodes * _NUM_DISTANCES + np.minimum(distances + radius, BITS) + 1
                ]
                query_idx = np.repeat(query_idx, high - low)
                nodes = index_ranges(low, high - low)
