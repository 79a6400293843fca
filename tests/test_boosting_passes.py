"""Tests for a boosting pass over a full block, where trees share histogram aggregation."""

import numpy as np
import pytest

from tickerloom.learning import trees
from tickerloom.learning.blocks import (
    CHUNKS_PER_BLOCK,
    ROWS_PER_CHUNK,
    Block,
    tree_draws,
)
from tickerloom.learning.ensemble import descend


@pytest.mark.parametrize("positive_share", [0.0, 0.5, 1.0])
def test_grouped_aggregation_yields_correct_histogram_per_tree(positive_share):
    rng = np.random.default_rng(0)
    n_rows = CHUNKS_PER_BLOCK * ROWS_PER_CHUNK
    bins = rng.integers(0, 16, (5, n_rows), np.uint8)
    seeds = np.arange(n_rows, dtype=np.uint64)
    bins[0] = 3
    labels = (rng.random((1, n_rows)) < positive_share).astype(np.int8)
    block = Block(
        bins, labels, seeds, np.tile(np.arange(16, dtype=np.uint8), (1, 5, 1))
    )
    features = rng.integers(0, 5, (1, 6, 64))
    thresholds = rng.integers(0, 16, (1, 6, 64))
    uncached_trees = trees._UncachedTrees(0, features, thresholds, np.zeros((1, 6, 64)))
    active_trees = {tree: (5 - tree, rng.permutation(5)[:4]) for tree in range(6)}
    assert (
        len(trees._group_trees({tree: 5 - tree for tree in active_trees}, n_rows // 64))
        == 2
    )

    histograms = dict(
        trees.Boosted()._histograms(
            block, slice(None), uncached_trees, active_trees, [0.0]
        )
    )
    derivatives = trees.GRADIENT_QUANTIZATION_LEVELS * np.array(
        [labels[0] - 0.5, np.full(n_rows, 0.25)]
    )
    for tree, (level, candidates) in active_trees.items():
        sample = np.flatnonzero(tree_draws(seeds, tree) < 0.8)
        nodes = descend(bins, sample, features[0, tree], thresholds[0, tree], level)
        expected = np.zeros((2, 16, 1 << level, 4))
        for stat_idx, candidate_idx in np.ndindex(2, 4):
            indices = bins[candidates[candidate_idx], sample], nodes, candidate_idx
            np.add.at(expected[stat_idx], indices, derivatives[stat_idx, sample])
        assert (histograms[0, tree] == expected).all()


@pytest.mark.parametrize("n_rows", [0, 1, 1_003])
@pytest.mark.parametrize("depth", [0, 3, 8, 9])
def test_bitwise_traversal_matches_reference_traversal(n_rows, depth):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 16, (12, n_rows), np.uint8)
    features = rng.integers(0, 12, 512)
    thresholds = rng.integers(0, 16, 512)
    expected = descend(bins, np.arange(n_rows), features, thresholds, depth)
    assert (
        trees._TreeTraverser(bins).reached(features, thresholds, depth).tolist()
        == expected.tolist()
    )
