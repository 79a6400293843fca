"""Histogram-based split finding shared by both tree learners, splitting many nodes per pass.

MLlib fits one ensemble at a time with one job per tree level, or over 20,000 jobs per study. Here
all fits share each pass: tasks build partial histograms from their cached blocks, and Spark merges
them. The sums are integers, so models do not depend on row order or partitioning.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD

from tickerloom.learning.ensemble import NO_SPLIT, TreeModel

# Gains below this fraction of the parent node's score are treated as rounding error.
MIN_SPLIT_GAIN = 1e-12
MERGE_FAN_IN = 32
# The low bits of a packed sum hold the weight. Neither half overflows within a single block.
WEIGHT_BITS = 32


class Splits(NamedTuple):
    """Each node's best split: candidate index, bin, gain, and the children's totals and weights."""

    candidates: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    totals: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class TreeEnsembleBuilder:
    """Holds the arrays of a ``TreeModel`` during training, with bin indices as thresholds."""

    features: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    values: np.ndarray
    covers: np.ndarray

    @classmethod
    def blank(cls, n_trials: int, n_trees: int, depth: int) -> Self:
        """Create a builder with zero-filled arrays indexed by (trial, tree, node)."""
        dtypes = (np.int16, np.uint8, float, float, float)
        return cls(
            *(np.zeros((n_trials, n_trees, 1 << depth), dtype) for dtype in dtypes)
        )

    def record(
        self, trial: int, tree: int, features: np.ndarray, splits: Splits
    ) -> None:
        """Store the splits for one level of a tree."""
        level = trial, tree, slice(len(features), 2 * len(features))
        self.features[level] = np.where(splits.gains > 0, features, NO_SPLIT)
        self.cuts[level], self.gains[level] = splits.cuts, splits.gains

    def model(
        self, trial: int, edges: np.ndarray, base: float, in_log_odds: bool
    ) -> TreeModel:
        """Build the trial's final model, converting bin indices to thresholds."""
        features = self.features[trial]
        features[:, 0] = NO_SPLIT
        arrays = (self.gains[trial], self.values[trial], self.covers[trial])
        return TreeModel(
            features, edges[features, self.cuts[trial]], *arrays, base, in_log_odds
        )


def split_nodes(histograms: RDD, penalty: float, min_weight: float) -> dict:
    """Merge the per-block histograms by key in one pass and return the ``Splits`` for each key.

    A histogram holds totals and weights, each indexed by (bin, node, candidate feature).
    """
    merged_rdd = histograms.reduceByKey(
        _merge_histograms, histograms.getNumPartitions()
    )
    find_splits = partial(best_splits, penalty=penalty, min_weight=min_weight)
    return merged_rdd.mapValues(find_splits).collectAsMap()


def split_few_nodes(histograms: RDD, penalty: float, min_weight: float) -> dict:
    """Find splits like ``split_nodes``, but on the driver to save a shuffle for small histograms."""
    depth = max(1, math.ceil(math.log(histograms.getNumPartitions(), MERGE_FAN_IN)))
    partial_sums = histograms.mapPartitions(lambda partition: [_add_up(partition)])
    merged = partial_sums.treeReduce(
        lambda one, other: _add_up([*one.items(), *other.items()]), depth
    )
    return {
        key: best_splits(histogram, penalty, min_weight)
        for key, histogram in merged.items()
    }


def best_splits(histogram: np.ndarray, penalty: float, min_weight: float) -> Splits:
    """Find each node's split that maximises the children's sum of ``total**2 / (weight + penalty)``.

    This is the Gini gain for positive-label and row counts, and the Newton gain for gradients and
    Hessians. Ties within rounding error go to the first candidate and the lowest bin.
    """
    totals, weights = histogram.astype(float, order="C").cumsum(axis=1)

    def compute_score(total: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return total**2 / np.maximum(weight + penalty, 1)

    parent_score = compute_score(totals[-1], weights[-1])
    right_weights = weights[-1] - weights
    gains = (
        compute_score(totals, weights)
        + compute_score(totals[-1] - totals, right_weights)
        - parent_score
    )
    gains *= (np.minimum(weights, right_weights) >= min_weight) & (
        gains > MIN_SPLIT_GAIN * parent_score
    )

    nodes = np.arange(gains.shape[1])
    candidate_gains = gains.max(axis=0)
    tie_threshold = candidate_gains.max(axis=1) - MIN_SPLIT_GAIN * parent_score[:, 0]
    candidates = (candidate_gains >= tie_threshold[:, None]).argmax(axis=1)
    gains = gains[:, nodes, candidates]
    cuts = np.where(
        gains.any(axis=0), (gains >= tie_threshold).argmax(axis=0), len(gains) - 1
    )

    def get_child_sums(cumulative: np.ndarray) -> np.ndarray:
        left = cumulative[cuts, nodes, candidates]
        return np.column_stack([left, cumulative[-1, nodes, candidates] - left])

    return Splits(
        candidates,
        cuts,
        gains.max(axis=0),
        get_child_sums(totals),
        get_child_sums(weights),
    )


def pack_sums(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pack each row's integer total and weight into an int64, so one addition updates both sums."""
    return (totals.astype(np.int64) << WEIGHT_BITS) + weights.astype(np.int64)


def unpack_histogram(sums: np.ndarray) -> np.ndarray:
    """Build a histogram from a block's summed ``pack_sums`` values, shaped (candidate, node, bin)."""
    unpacked = np.array([sums >> WEIGHT_BITS, sums & (1 << WEIGHT_BITS) - 1])
    return _downcast(unpacked).transpose(0, 3, 2, 1)


def _downcast(sums: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that holds them, to reduce shuffle size."""
    return sums.astype(np.min_scalar_type(-1 - int(max(sums.max(), -sums.min()))))


def _merge_histograms(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _downcast(np.add(one, other, dtype=np.int64))


def _add_up(keyed_histograms: Iterable[tuple]) -> dict:
    sums = {}
    for key, histogram in keyed_histograms:
        sums[key] = (
            np.add(sums[key], histogram, dtype=np.int64) if key in sums else histogram
        )
    return sums
