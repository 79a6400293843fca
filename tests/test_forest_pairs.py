"""Tests that forest histograms match whether candidate features are summed singly or in pairs."""

from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from tickerloom.learning import trees
from tickerloom.learning.blocks import Block, tree_draws
from tickerloom.learning.ensemble import descend, pick

N_ROWS, N_FEATURES = 60_000, 9


def make_random_block_and_tree(n_bins, n_candidates, level):
    """Return a random block and a stub broadcast of a tree's splits and candidate features."""
    rng = np.random.default_rng(level)
    block = Block(
        rng.integers(0, n_bins, (N_FEATURES, N_ROWS), np.uint8),
        rng.integers(0, 2, (1, N_ROWS), np.int8),
        np.arange(N_ROWS, dtype=np.uint64),
        np.tile(np.arange(n_bins).astype(np.uint8), (1, N_FEATURES, 1)),
    )
    features, thresholds = (
        rng.integers(0, n, (1, 1, 256)) for n in (N_FEATURES, n_bins - 1)
    )
    sort_keys = rng.random((1, 1 << level, N_FEATURES))
    return block, SimpleNamespace(
        value=(features, thresholds, sort_keys.argsort()[..., :n_candidates])
    )


@pytest.mark.parametrize(
    "n_bins, n_candidates", [(16, 6), (16, 5), (11, 2), (17, 6), (256, 6)]
)
def test_histograms_match_reference_counts_at_every_level(n_bins, n_candidates):
    forest = trees.Forest(trees=1, bins=n_bins)
    row_indices = np.arange(N_ROWS)
    for level in range(8):
        block, state = make_random_block_and_tree(n_bins, n_candidates, level)
        ((_, histogram),) = forest._histograms(block, slice(None), state, level)
        features, thresholds, candidates = state.value
        nodes = descend(
            block.codes, row_indices, features[0, 0], thresholds[0, 0], level
        )
        bootstrap_counts = trees.BOOTSTRAP_POISSON_CDF.searchsorted(
            tree_draws(block.seeds, 0)
        )
        expected = np.zeros((2, n_bins, 1 << level, n_candidates), int)
        for candidate_idx, node_features in enumerate(candidates[0].T):
            for sums, weights in zip(
                expected, (bootstrap_counts * block.labels[0], bootstrap_counts)
            ):
                np.add.at(
                    sums,
                    (
                        block.codes[node_features[nodes], row_indices],
                        nodes,
                        candidate_idx,
                    ),
                    weights,
                )
        assert np.array_equal(histogram, expected), level


def test_shallow_levels_avoid_lookup_per_row_and_candidate(monkeypatch):
    block, state = make_random_block_and_tree(n_bins=16, n_candidates=8, level=2)
    monkeypatch.setattr(trees, "pick", Mock(wraps=pick))
    list(trees.Forest(trees=1)._histograms(block, slice(None), state, level=2))
    assert trees.pick.call_count < 8
