"""Partition vectors and prune queries using cells taken from the upper nodes of a cover tree.

Centroids come from a bounded sample, which affects only pruning efficiency. Each cell's radius is
computed over all its vectors, so the upper bound on a query's score in that cell always holds.
"""

import heapq
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickerloom.llm.cover_tree import ROUNDING_TOLERANCE, CoverTree
from tickerloom.llm.texts import sizes_to_offsets

MAX_CELLS = 1_024
SAMPLE_ROWS_PER_CELL = 8


@dataclass(frozen=True)
class Centroids:
    """A matrix of centroids, one row per cell. Each vector is assigned to its nearest centroid."""

    centres: np.ndarray

    @classmethod
    def over(cls, vectors: DataFrame, max_cells: int, width: int) -> Self:
        """Fit up to ``max_cells`` centroids by expanding a sample cover tree's largest nodes."""
        n_cells = min(max_cells, MAX_CELLS)
        sample_df = vectors.orderBy(xxhash64("vec_id")).limit(
            SAMPLE_ROWS_PER_CELL * n_cells
        )
        sample = to_padded_matrix(sample_df.toArrow()["embedding"], width)
        tree = CoverTree(np.arange(len(sample)), sample, leaf_size=1)
        heap = [(-len(sample), 0)]
        while len(heap) < n_cells and not tree.is_leaf[heap[0][1]]:
            for child in tree.children(np.array([heapq.heappop(heap)[1]])):
                heapq.heappush(heap, (tree.starts[child] - tree.stops[child], child))
        nodes = [node for _, node in heapq.nsmallest(n_cells, heap)]
        return cls(tree.points[tree.starts[nodes]])

    def nearest(self, embeddings: pa.Array) -> list[np.ndarray]:
        """Return each vector's nearest cell and its distance to that cell's centroid."""
        points = self._points(embeddings)
        cells = ((self.centres**2).sum(axis=1) - 2 * points @ self.centres.T).argmin(
            axis=1
        )
        return [cells, np.linalg.norm(points - self.centres[cells], axis=1)]

    def most_promising(self, queries: pa.Array, radii: np.ndarray) -> list[np.ndarray]:
        """Return the cell with the highest-scoring centroid for each query.

        Empty cells, which are marked by a negative radius, are skipped.
        """
        scores = self._points(queries) @ self.centres.T
        return [np.where(radii >= 0, scores, -math.inf).argmax(axis=1)]

    def within_reach(
        self, queries: pa.Array, cutoffs: pa.Array, radii: np.ndarray
    ) -> list[pa.Array]:
        """Return, for each query, the cells whose upper bound meets the query's score cutoff."""
        points = self._points(queries)
        padded_radii = radii + ROUNDING_TOLERANCE * (
            radii + np.linalg.norm(self.centres, axis=1)
        )
        bounds = points @ self.centres.T + np.outer(
            np.linalg.norm(points, axis=1), padded_radii
        )
        mask = ~(bounds < cutoffs.fill_null(-math.inf).to_numpy()[:, None])
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(mask.sum(axis=1)), mask.nonzero()[1]
            )
        ]

    def _points(self, embeddings: pa.Array) -> np.ndarray:
        return to_padded_matrix(embeddings, self.centres.shape[1]).astype(float)


def to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a matrix with one vector per row, zero-padded to ``width``."""
    components = pc.list_flatten(embeddings).to_numpy()
    vectors = np.zeros((len(embeddings), width), components.dtype)
    vectors[np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        components
    )
    return vectors
