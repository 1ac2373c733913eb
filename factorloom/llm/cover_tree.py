"""Cover trees over integer vectors and dual-tree maximum inner product search (MIPS).

The trees follow Beygelzimer, Kakade and Langford (2006), and the search follows Curtin and Ram,
"Dual-tree fast exact max-kernel search" (2014). A query's norm does not affect its matches, so
queries are grouped by direction and scores are normalized by the query norm for comparison.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from factorloom.llm.batches import lengths_to_offsets, index_ranges

# The covering radius shrinks by this factor at each level.
BASE = 1.3
LEAF_POINTS = 16
NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
# Split a query node once it adds this many times as much slack to the bound as a data node does.
_QUERY_SPLIT_RATIO = 1.5
# Batch query nodes until separate traversals would save this many inner products per node.
_PRODUCTS_PER_WALK = 4096
_MAX_PRODUCTS = 1 << 20


def score_upper_bound(centre_score, query_norm, query_radius, data_norm, data_radius):
    """Return an upper bound on inner products between two balls, allowing for rounding error.

    The arguments may be scalars, NumPy arrays or Spark columns.
    """
    max_norm_product = (query_norm + query_radius) * (data_norm + data_radius)
    return centre_score + max_norm_product * (1 + 1e-9) - query_norm * data_norm


def directions(points: np.ndarray) -> np.ndarray:
    """Normalize integer vectors to unit length, leaving zero vectors unchanged."""
    return points / np.maximum(np.linalg.norm(points * 1.0, axis=-1, keepdims=True), 1)


class CoverTree(NamedTuple):
    """An array-backed cover tree.

    Node ``i`` covers the points ``starts[i]:stops[i]``, the first of which is its centre. Its
    children are the nodes ``first_child[i]:first_child[i + 1]``, and the first child shares its
    centre. Each child covers points within its level's covering radius, and sibling centres are
    separated by more than that radius.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, of_queries: bool = False
    ) -> CoverTree:
        """Build a tree, using distances between normalized vectors if ``of_queries`` is set."""
        coordinates = directions(points) if of_queries else points * 1.0
        order = np.argsort(ids)

        def compute_centre_distances(start: int, stop: int) -> np.ndarray:
            deltas = coordinates[order[start:stop]] - coordinates[order[start]]
            return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))

        radius = compute_centre_distances(0, len(ids)).max()
        nodes = [(0, len(ids), radius, radius)]
        first_child = []
        for start, stop, radius, cover_radius in nodes:
            first_child.append(len(nodes))
            if stop - start <= LEAF_POINTS or radius == 0:
                continue
            while cover_radius >= radius:
                cover_radius /= BASE
            while start < stop:
                distances = compute_centre_distances(start, stop)
                uncovered = distances > cover_radius
                order[start:stop] = order[start:stop][
                    np.argsort(uncovered, kind="stable")
                ]
                nodes.append(
                    (
                        start,
                        stop - uncovered.sum(),
                        distances[~uncovered].max(),
                        cover_radius,
                    )
                )
                start = nodes[-1][1]
        starts, stops, radii, _ = map(np.array, zip(*nodes))
        min_dtype = np.min_scalar_type(min(int(points.min()), -int(points.max()) - 1))
        child_offsets = np.array([*first_child, len(nodes)])
        return cls(
            ids[order],
            points[order].astype(min_dtype),
            starts,
            stops,
            radii,
            child_offsets,
        )

    def expand(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the child nodes and newly reached points (new child centres and leaf points)."""
        child_starts = self.first_child[nodes]
        child_counts = np.diff(self.first_child)[nodes]
        leaves = nodes[child_counts == 0]
        centres = self.starts[
            index_ranges(child_starts + 1, np.maximum(child_counts - 1, 0))
        ]
        leaf_points = index_ranges(
            self.starts[leaves] + 1, (self.stops - self.starts)[leaves] - 1
        )
        return index_ranges(child_starts, child_counts), np.append(centres, leaf_points)


class DualTreeSearch:
    """Find each query's top-k ``scores`` and their ``ids``, in descending score order.

    Ties are broken by the smaller ID, and unfilled slots hold ``NO_SCORE``. Scores below a query's
    entry in ``min_scores`` may be omitted. ``products`` counts the inner products computed.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, min_scores: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._floors = min_scores
        self._query_points = queries.points * 1.0
        self._data_points = data.points * 1.0
        self._query_norms = np.linalg.norm(self._query_points, axis=1)
        self._data_norms = np.linalg.norm(self._data_points, axis=1)
        self._query_sizes = queries.stops - queries.starts
        self._data_sizes = data.stops - data.starts
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.products = 0
        root = np.zeros(1, np.int64)
        self._offer(np.arange(len(queries.ids)), root)
        stack = [(root, root)]
        while stack:
            stack += self._descend(*stack.pop())

    def worst_kth(self) -> float:
        """Return the lowest pruning threshold across all queries, normalized by query norm."""
        return self._worst_kths(np.zeros(1, np.int64))[0]

    def _kth(self, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[query_idx, -1], self._floors[query_idx])

    def _members(self, query_nodes: np.ndarray) -> np.ndarray:
        return index_ranges(
            self._queries.starts[query_nodes], self._query_sizes[query_nodes]
        )

    def _worst_kths(self, query_nodes: np.ndarray) -> np.ndarray:
        query_idx = self._members(query_nodes)
        thresholds = self._kth(query_idx)
        normalized = thresholds / np.maximum(self._query_norms[query_idx], 1)
        offsets = lengths_to_offsets(self._query_sizes[query_nodes])[:-1]
        return np.minimum.reduceat(
            np.where(thresholds > -_MAX_SCORE, normalized, -np.inf), offsets
        )

    def _descend(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Prune query-data node pairs, then expand the side that adds more slack to the bound.

        The centres of ``data_nodes`` must already be scored against the queries. Returns the node
        batches to visit next.
        """
        queries, data = self._queries, self._data
        data_nodes = data_nodes[self._data_sizes[data_nodes] > 1]
        if len(query_nodes) > 1 and len(query_nodes) * len(data_nodes) > _MAX_PRODUCTS:
            return [(half, data_nodes) for half in np.array_split(query_nodes, 2)]
        unpruned = self._unpruned(query_nodes, data_nodes)
        if not unpruned.any():
            return []
        rows = unpruned.any(axis=1)
        cols = unpruned.any(axis=0)
        query_nodes, data_nodes, unpruned = (
            query_nodes[rows],
            data_nodes[cols],
            unpruned[rows][:, cols],
        )
        prunable_products = (
            self._query_sizes[query_nodes] @ ~unpruned @ self._data_sizes[data_nodes]
        )
        if prunable_products > _PRODUCTS_PER_WALK * len(query_nodes):
            return [
                (node, data_nodes[mask])
                for node, mask in zip(query_nodes[:, None], unpruned)
            ]
        radii = data.radii[data_nodes]
        query_slack = (
            queries.radii[query_nodes] * self._data_norms[data.starts[data_nodes]].max()
        )
        has_children = (
            queries.first_child[query_nodes + 1] > queries.first_child[query_nodes]
        )
        to_split = has_children & (query_slack > _QUERY_SPLIT_RATIO * radii.max())
        if to_split.any():
            return [
                (
                    np.append(
                        query_nodes[~to_split], queries.expand(query_nodes[to_split])[0]
                    ),
                    data_nodes,
                )
            ]
        to_expand = radii * BASE >= radii.max()
        children, new_points = data.expand(data_nodes[to_expand])
        self._offer(self._members(query_nodes), new_points)
        return [(query_nodes, np.append(data_nodes[~to_expand], children))]

    def _unpruned(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return a mask of node pairs whose upper bound meets the query node's lowest threshold."""
        centre_idx = self._data.starts[data_nodes]
        query_centres = directions(
            self._query_points[self._queries.starts[query_nodes]]
        )
        upper_bounds = score_upper_bound(
            query_centres @ self._data_points[centre_idx].T,
            np.linalg.norm(query_centres, axis=1, keepdims=True),
            self._queries.radii[query_nodes, None],
            self._data_norms[centre_idx],
            self._data.radii[data_nodes],
        )
        return upper_bounds >= self._worst_kths(query_nodes)[:, None]

    def _offer(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        data_idx = data_idx[np.argsort(self._data.ids[data_idx])]
        batch_size = max(1, _MAX_PRODUCTS // len(query_idx))
        for batch in np.split(data_idx, range(batch_size, len(data_idx), batch_size)):
            scores = self._exact_scores(query_idx, batch)
            is_candidate = scores >= self._kth(query_idx)[:, None]
            if is_candidate.any():
                rows = is_candidate.any(axis=1)
                cols = is_candidate.any(axis=0)
                self._keep_best(query_idx[rows], batch[cols], scores[rows][:, cols])

    def _keep_best(
        self, query_idx: np.ndarray, data_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        scores, ids = _select_top_k(scores, self._data.ids[data_idx], k)
        scores = np.hstack([self.scores[query_idx], scores])
        ids = np.hstack([self.ids[query_idx], ids])
        top_k_idx = np.lexsort((ids, ~scores))[:, :k]
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, 1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, 1)

    def _exact_scores(self, query_idx: np.ndarray, data_idx: np.ndarray) -> np.ndarray:
        """Compute exact inner products, clipped to the int64 range.

        Doubles are exact only below 2^53, so large values use arbitrary-precision integers.
        """
        self.products += len(query_idx) * len(data_idx)
        if (
            self._query_norms[query_idx].max() * self._data_norms[data_idx].max()
            < 2.0**52
        ):
            return (
                self._query_points[query_idx] @ self._data_points[data_idx].T
            ).astype(np.int64)
        scores = (
            self._queries.points[query_idx].astype(object)
            @ self._data.points[data_idx].T
        )
        return np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-k scores and IDs, unsorted, breaking ties by lowest column index."""
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] <= k:
        return scores, ids
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_scores
    tied = scores == kth_scores
    top_k_mask = above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
    return scores[top_k_mask].reshape(-1, k), ids[top_k_mask].reshape(-1, k)
