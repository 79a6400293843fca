"""A fitted tree ensemble, stored as arrays sized by the hyperparameters rather than the data."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.learning.learners import ArrayModel

NO_SPLIT = -1
# Beyond this depth, row-wise traversal is faster than evaluating every node bitwise.
MAX_BITWISE_DEPTH = 8
# Moving a row down one level costs about as much as evaluating this many split conditions.
SPLIT_TESTS_PER_STEP = 5
TREES_PER_TRAVERSAL = 4


@dataclass(frozen=True)
class TreeModel(ArrayModel):
    """An ensemble of complete binary trees stored in heap order.

    Node ``n`` routes a row to ``2n + 1`` if it is above the threshold and to ``2n`` otherwise. A
    node without a split routes every row to ``2n``.

    ``features``, ``thresholds`` and ``gains`` are indexed by (tree, internal node), with the root
    at 1. ``values`` and ``covers`` (training weights) are indexed by (tree, leaf). The output is
    ``base`` plus the sum of the leaf values, as either a probability or log-odds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    covers: np.ndarray
    base: float
    in_log_odds: bool

    @property
    def depth(self) -> int:
        """The number of levels above the leaves."""
        return self.values.shape[1].bit_length() - 1

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return self._scores(sum(self.tree_outputs(columns)))

    def predict_swapped(
        self,
        columns: np.ndarray,
        permuted_columns: np.ndarray,
        feature_groups: np.ndarray,
    ) -> np.ndarray:
        """Score rows with each feature group permuted, re-traversing only paths that diverge."""
        totals = np.zeros((feature_groups.max() + 2, columns.shape[1]))
        if self._questions:
            split_masks = np.vstack(
                [self._questions.answers(x) for x in (columns, permuted_columns)]
            )
            find_rerouted = partial(
                _find_rerouted_rows_bitwise,
                split_masks,
                columns.shape[1],
                feature_groups,
            )
            routes = map(find_rerouted, self.features, self._questions.of_nodes)
        else:
            find_rerouted = partial(_detours, columns, permuted_columns, feature_groups)
            routes = map(find_rerouted, self.features, self.thresholds)
        for values, (leaves, rerouted_idx, rerouted_leaves) in zip(self.values, routes):
            rerouted_totals = pick(totals, rerouted_idx) + pick(values, rerouted_leaves)
            totals += pick(values, leaves)
            totals.ravel()[rerouted_idx] = rerouted_totals
        return self._scores(totals)

    def for_tasks(self) -> Self:
        return replace(self, gains=np.empty(0), covers=np.empty(0))

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's log-odds under a boosted model."""
        return self.base + sum(self.tree_outputs(columns))

    def tree_outputs(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's contribution to the output for the given rows."""
        return map(pick, self.values, self._leaves(columns))

    def split_points(self) -> dict[int, np.ndarray]:
        """Return the distinct thresholds of each feature used in a split."""
        used_features = np.unique(self.features[self.features != NO_SPLIT]).tolist()
        return {
            feature: np.unique(self.thresholds[self.features == feature])
            for feature in used_features
        }

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per split or leaf. Each root is node 0, and leaves have ``feature`` -1."""
        rows = [row for tree in range(len(self.values)) for row in self.node_rows(tree)]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    def node_rows(self, tree: int) -> list[dict]:
        """Return the ``nodes`` rows for one tree, skipping pass-through nodes."""
        n_leaves = self.values.shape[1]
        rows, queue = [], [1]
        for heap_idx in queue:
            while heap_idx < n_leaves and self.features[tree, heap_idx] == NO_SPLIT:
                heap_idx *= 2
            n_subtree_leaves = n_leaves >> (heap_idx.bit_length() - 1)
            first_leaf = heap_idx * n_subtree_leaves - n_leaves
            row = {
                **{
                    "tree": tree,
                    "node": len(rows),
                    "feature": NO_SPLIT,
                    "threshold": np.inf,
                },
                **{
                    "at_or_below": -1,
                    "above": -1,
                    "prediction": 0.0,
                    "improvement": 0.0,
                },
                "cover": self.covers[
                    tree, first_leaf : first_leaf + n_subtree_leaves
                ].sum(),
            }
            if heap_idx < n_leaves:
                row["feature"] = int(self.features[tree, heap_idx])
                row["improvement"] = self.gains[tree, heap_idx]
                row["threshold"] = self.thresholds[tree, heap_idx]
                row["at_or_below"], row["above"] = len(queue), len(queue) + 1
                queue += [2 * heap_idx, 2 * heap_idx + 1]
            else:
                row["prediction"] = self.values[tree, first_leaf]
            rows.append(row)
        return rows

    @cached_property
    def _questions(self) -> "_Questions | None":
        """The index of distinct splits, or None if row-wise traversal would be cheaper."""
        if not 0 < self.depth <= MAX_BITWISE_DEPTH:
            return None
        split_index = _Questions(self)
        n_steps = len(self.values) * self.depth
        return (
            split_index if split_index.size <= SPLIT_TESTS_PER_STEP * n_steps else None
        )

    def _leaves(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        rows = np.arange(columns.shape[1])
        if self._questions:
            split_masks = self._questions.answers(columns)
            for start in range(0, len(self.values), TREES_PER_TRAVERSAL):
                split_ids = self._questions.of_nodes[
                    start : start + TREES_PER_TRAVERSAL
                ].T
                yield from traverse_bitwise(
                    partial(_get_split_masks, split_masks, split_ids),
                    self.depth,
                    len(rows),
                )
        else:
            for features, thresholds in zip(self.features, self.thresholds):
                yield descend(columns, rows, features, thresholds, self.depth)

    def _scores(self, totals: np.ndarray) -> np.ndarray:
        outputs = self.base + totals
        return (
            1 / (1 + np.exp(-outputs)) if self.in_log_odds else np.minimum(outputs, 1)
        )


class _Questions:
    """Index of a model's distinct splits, with IDs starting at 1.

    ``of_nodes`` holds each node's split ID, or 0 if the node does not split.
    """

    def __init__(self, model: TreeModel) -> None:
        self._points, self.size = model.split_points(), 1
        self.of_nodes = np.zeros(model.features.shape, np.intp)
        for feature, points in self._points.items():
            uses_feature = model.features == feature
            self.of_nodes[uses_feature] = self.size + points.searchsorted(
                model.thresholds[uses_feature]
            )
            self.size += len(points)

    def answers(self, columns: np.ndarray) -> np.ndarray:
        """Return one packed bitmask per split, marking the rows above its threshold."""
        above = (
            columns[feature] > points[:, None]
            for feature, points in self._points.items()
        )
        no_split_mask = np.packbits(np.zeros(columns.shape[1], bool))
        return np.vstack(
            [no_split_mask, *(np.packbits(flags, axis=1) for flags in above)]
        )


def pick(
    values: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather values at indices known to be in range. Clipping is much faster than bounds checks."""
    return values.take(places, mode="clip", out=out)


def descend(
    columns: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Traverse one tree and return each row's zero-based node index within level ``depth``."""
    nodes = np.ones(len(rows), np.intp)
    offsets = features.astype(np.intp) * columns.shape[1]
    for _ in range(depth):
        above = columns.take(pick(offsets, nodes) + rows) > pick(cuts, nodes)
        nodes += nodes
        nodes += above
    return nodes - (1 << depth)


def traverse_bitwise(
    get_masks: Callable[[np.ndarray], np.ndarray], depth: int, n_rows: int
) -> np.ndarray:
    """Traverse all rows like ``descend``, using one bit per row and node.

    ``get_masks`` must return a new array holding, for each given node, the packed bitmask of rows
    above its threshold. Any axes between the node and row axes index separate trees, which are
    traversed together.
    """
    nodes, node_masks = np.ones(1, np.intp), None
    positions = np.zeros(n_rows, np.min_scalar_type((1 << depth) - 1))
    for level in range(depth):
        above = get_masks(nodes)
        if node_masks is None:
            node_masks = np.empty((1 << depth - 1, *above.shape[1:]), np.uint8)
            node_masks[0] = 255
        above &= node_masks[: len(nodes)]
        goes_right = np.unpackbits(np.bitwise_or.reduce(above), axis=-1, count=n_rows)
        positions = positions + positions + goes_right
        if level < depth - 1:
            node_masks[: len(nodes)] ^= above
            node_masks[len(nodes) : 2 * len(nodes)] = above
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
    return positions


def _get_split_masks(
    split_masks: np.ndarray, split_ids: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return split_masks.take(split_ids[nodes], axis=0)


def _find_rerouted_rows_bitwise(
    split_masks: np.ndarray,
    n_rows: int,
    feature_groups: np.ndarray,
    features: np.ndarray,
    split_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find rerouted rows like ``_detours``, given the original then the permuted split masks.

    Only a feature group on a row's path can reroute it, so one traversal per level covers all
    groups. Each traversal uses the permuted masks for the group that first appears on the row's
    path at that level.
    """
    depth = len(features).bit_length() - 1
    nodes = np.arange(2 * len(features))
    # Each node's ancestor at each level, indexed by (level, node); 0 if the node is above the level.
    levels_up = np.frexp(nodes)[1] - 1 - np.arange(depth)[:, None]
    ancestors = np.where(levels_up >= 0, nodes >> levels_up.clip(0), 0)
    path_groups = np.where(split_ids > 0, feature_groups[features], NO_SPLIT)[ancestors]
    is_first_use = [
        (path_groups[:level] != groups).all(axis=0)
        for level, groups in enumerate(path_groups)
    ]
    node_groups, leaf_groups = np.hsplit(
        np.where(is_first_use, path_groups, NO_SPLIT), 2
    )
    uses_permuted = (node_groups == feature_groups[features]) & (
        ancestors[:, : len(features)] > 0
    )
    variant_ids = np.vstack(
        [split_ids + len(split_masks) // 2 * uses_permuted, split_ids]
    )
    *variant_leaves, leaves = traverse_bitwise(
        partial(_get_split_masks, split_masks, variant_ids.T), depth, n_rows
    )

    rerouted_idx, rerouted_leaves = [], []
    for group_offsets, new_leaves in zip(
        leaf_groups.astype(np.intp) * n_rows, variant_leaves
    ):
        rows = np.flatnonzero(new_leaves != leaves)
        rerouted_idx.append(pick(group_offsets, pick(leaves, rows)) + rows)
        rerouted_leaves.append(pick(new_leaves, rows))
    return leaves, np.concatenate(rerouted_idx), np.concatenate(rerouted_leaves)


def _detours(
    columns: np.ndarray,
    permuted_columns: np.ndarray,
    feature_groups: np.ndarray,
    features: np.ndarray,
    cuts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the rows that reach a different leaf of one tree when a feature group is permuted.

    Return each row's original leaf, the flat (group, row) indices of the rerouted rows, and the
    leaves they reach instead.
    """
    rows = np.arange(columns.shape[1])
    offsets = features.astype(np.intp) * columns.shape[1]
    depth = len(features).bit_length() - 1
    group_offsets = feature_groups.take(features) * len(rows)
    nodes = np.ones(len(rows), np.intp)
    has_diverged = np.zeros(columns.size, bool)
    rerouted_idx = rerouted_rows = rerouted_nodes = np.zeros(0, np.intp)
    for _ in range(depth):
        cells = offsets.take(rerouted_nodes) + rerouted_rows
        pair_idx = group_offsets.take(rerouted_nodes) + rerouted_rows
        values = np.where(
            pair_idx == rerouted_idx, permuted_columns.take(cells), columns.take(cells)
        )
        rerouted_nodes = 2 * rerouted_nodes + (values > cuts.take(rerouted_nodes))

        cells = offsets.take(nodes) + rows
        thresholds = cuts.take(nodes)
        above = columns.take(cells) > thresholds
        pair_idx = group_offsets.take(nodes) + rows
        nodes = 2 * nodes + above
        diverging = np.flatnonzero(
            ((permuted_columns.take(cells) > thresholds) != above)
            & ~has_diverged.take(pair_idx)
        )
        has_diverged[pair_idx[diverging]] = True
        rerouted_idx = np.concatenate([rerouted_idx, pair_idx[diverging]])
        rerouted_rows = np.concatenate([rerouted_rows, diverging])
        rerouted_nodes = np.concatenate([rerouted_nodes, nodes[diverging] ^ 1])
    return nodes - (1 << depth), rerouted_idx, rerouted_nodes - (1 << depth)
