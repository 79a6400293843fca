"""Exact maximum inner product search between a block of queries and a block of vectors.

Both blocks are indexed by cover trees and searched with a dual-tree traversal (Curtin and Ram
2014). A query within ``p`` of centre ``q`` and a vector within ``r`` of centre ``x`` score at most
``q.x + p|x| + r|q| + pr``. A node pair is pruned if this upper bound is below the lowest current
k-th best score among the query node's queries.
"""

import math
from collections.abc import Iterator

import numpy as np

# Ratio between the covering radii of consecutive levels.
SCALE_BASE = 1.3
LEAF_SIZE = 32
# Maximum number of data nodes or vectors compared with a set of queries in one matrix.
CHUNK_COLUMNS = 256
# Prevents rounding errors from pruning a pair that ties with the k-th best score.
ROUNDING_TOLERANCE = 1e-9
EXACT_DOUBLE_LIMIT = 2.0**52


class CoverTree:
    """A cover tree in which each node is a contiguous range of points, centred on the first one.

    A node's children cover its points at the next smaller radius, and their centres are separated
    by more than that radius. The first child shares its parent's centre. Nodes with at most
    ``leaf_size`` points are not split.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        points = vectors.astype(float)
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        radii = []
        child_ranges = []
        for start, stop in ranges:
            members = order[start:stop].copy()
            first_child = len(ranges)
            radius = 0.0
            if len(members) > 1:
                deltas = points[members] - points[members[0]]
                sq_norms = np.einsum("ij,ij->i", deltas, deltas)
                radius = math.sqrt(sq_norms.max())
            if len(members) > leaf_size and 0 < radius < math.inf:
                for child in _greedy_cover(deltas, sq_norms, radius):
                    order[start : start + len(child)] = members[child]
                    ranges.append((start, start + len(child)))
                    start += len(child)
            radii.append(radius)
            child_ranges.append((first_child, len(ranges)))
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.norms = np.linalg.norm(self.points, axis=1)
        self.radii = np.array(radii)
        self.starts, self.stops = np.array(ranges).T
        self.child_starts, self.child_stops = np.array(child_ranges).T
        self.is_leaf = self.child_starts == self.child_stops

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of ``nodes``."""
        return _concat_ranges(self.child_starts[nodes], self.child_stops[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under ``nodes``, grouped by node."""
        return _concat_ranges(self.starts[nodes], self.stops[nodes])

    def narrowed(self, nodes: np.ndarray, radius: float) -> np.ndarray:
        """Recursively replace internal nodes whose radius exceeds ``radius`` with their children."""
        while (
            should_expand := (self.radii[nodes] > radius) & ~self.is_leaf[nodes]
        ).any():
            nodes = np.r_[nodes[~should_expand], self.children(nodes[should_expand])]
        return nodes


class DualTreeSearch:
    """Finds each query's top ``k`` vectors, excluding self-matches. Ties go to the smaller id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.n_scored = 0
        shape = (len(queries.ids), k)
        self._scores = np.zeros(shape, np.result_type(queries.vectors, data.vectors))
        self._ids = np.zeros(shape, np.int64)
        self._filled = np.zeros(shape, bool)
        self._doubles_suffice = (
            queries.norms.max() * data.norms.max() < EXACT_DOUBLE_LIMIT
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return parallel arrays of query ids, vector ids and scores."""
        root = np.zeros(1, int)
        stack = [(root, root)]
        while stack:
            stack.extend(self._visit(*stack.pop()))
        query_ids = self.queries.ids[self._filled.nonzero()[0]]
        return query_ids, self._ids[self._filled], self._scores[self._filled]

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Prune query nodes against sibling data nodes, score leaves, and yield pairs to visit."""
        query_nodes = self.queries.narrowed(
            query_nodes, self.data.radii[data_nodes].max()
        )
        bounds = self._bounds(query_nodes, data_nodes)
        sizes = self.queries.stops[query_nodes] - self.queries.starts[query_nodes]
        cutoffs = np.minimum.reduceat(
            self._kth(self.queries.members(query_nodes)), sizes.cumsum() - sizes
        )
        unpruned = ~(bounds < cutoffs[:, None])
        is_leaf = self.data.is_leaf[data_nodes]

        rows = self.queries.members(query_nodes[unpruned[:, is_leaf].any(axis=1)])
        for columns in _iter_chunks(
            self.data.members(data_nodes[is_leaf & unpruned.any(axis=0)])
        ):
            self._score(rows, columns)

        # Yield each query node's highest-bound data node last, so that it is popped first and
        # raises the pruning cutoff early.
        best_idx = bounds.argmax(axis=1)
        for is_best in (False, True):
            for idx in np.flatnonzero(~is_leaf):
                selected = query_nodes[
                    unpruned[:, idx] & ((best_idx == idx) == is_best)
                ]
                if len(selected):
                    yield from (
                        (selected, chunk)
                        for chunk in _iter_chunks(self.data.children(data_nodes[[idx]]))
                    )

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        query_idx = self.queries.starts[query_nodes]
        data_idx = self.data.starts[data_nodes]
        query_norms = self.queries.norms[query_idx]
        data_norms = self.data.norms[data_idx]
        norm_bounds = np.outer(
            query_norms + self.queries.radii[query_nodes],
            data_norms + self.data.radii[data_nodes],
        )
        centre_scores = self.queries.points[query_idx] @ self.data.points[data_idx].T
        return (
            centre_scores
            + (1 + ROUNDING_TOLERANCE) * norm_bounds
            - np.outer(query_norms, data_norms)
        )

    def _kth(self, rows: np.ndarray) -> np.ndarray:
        return np.where(self._filled[rows, -1], self._scores[rows, -1], -np.inf)

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Score queries ``rows`` against vectors ``columns`` and update the top-k results."""
        if self._doubles_suffice:
            scores = self.queries.points[rows] @ self.data.points[columns].T
        else:
            scores = self.queries.vectors[rows] @ self.data.vectors[columns].T
        self.n_scored += scores.size
        cutoffs = self._kth(rows)
        if len(columns) > self.k:
            # Use the (k + 1)-th best score, since the top k may include a self-match.
            unset = np.isinf(cutoffs)
            cutoffs[unset] = np.partition(scores[unset], -self.k - 1, axis=1)[
                :, -self.k - 1
            ]
        not_self = self.queries.ids[rows, None] != self.data.ids[columns]
        row, column = (not_self & (scores >= cutoffs[:, None])).nonzero()

        affected = np.unique(rows[row])
        filled = self._filled[affected]
        query_idx = np.r_[affected[filled.nonzero()[0]], rows[row]]
        ids = np.r_[self._ids[affected][filled], self.data.ids[columns[column]]]
        values = np.r_[
            self._scores[affected][filled],
            scores[row, column].astype(self._scores.dtype),
        ]
        order = np.lexsort((ids, -values, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        slots = query_idx[top_k], ranks[ranks < self.k]
        self._ids[slots], self._scores[slots], self._filled[slots] = (
            ids[top_k],
            values[top_k],
            True,
        )


def _greedy_cover(
    deltas: np.ndarray, sq_norms: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Greedily cover points, given relative to the first, with balls of the next smaller scale."""
    scale = SCALE_BASE ** math.floor(math.log(radius, SCALE_BASE) - ROUNDING_TOLERANCE)
    uncovered = np.ones(len(deltas), bool)
    for centre in range(len(deltas)):
        if uncovered[centre]:
            sq_dists = (
                sq_norms[centre:]
                + sq_norms[centre]
                - 2 * (deltas[centre:] @ deltas[centre])
            )
            sq_dists[0] = 0
            child = centre + np.flatnonzero(uncovered[centre:] & (sq_dists <= scale**2))
            uncovered[child] = False
            yield child


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - starts
    return np.repeat(stops - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def _iter_chunks(items: np.ndarray) -> Iterator[np.ndarray]:
    return (
        items[start : start + CHUNK_COLUMNS]
        for start in range(0, len(items), CHUNK_COLUMNS)
    )
