"""What the targets of one fold share within a boosting pass."""

from unittest.mock import Mock

import numpy as np

from tickerloom.learning import blocks, trees
from tickerloom.learning.blocks import NOT_TRAINING, Block, tree_draws


def test_rows_are_binned_once_per_fold_and_drawn_once_per_tree(monkeypatch):
    random = np.random.default_rng(0)
    seeds = np.arange(500, dtype=np.uint64)
    codes = random.integers(0, 16, (1, 500), np.uint8)
    labels = random.integers(0, 2, (4, 500), np.int8)
    labels[2:, ::3] = NOT_TRAINING
    bin_of = np.tile(np.arange(16, dtype=np.uint8), (4, 1, 1))
    bin_of[3] //= 2
    arrays = (
        np.zeros((4, 3, 4), int),
        random.integers(0, 8, (4, 3, 4)),
        random.random((4, 3, 4)),
    )
    work = {1: (1, np.array([0])), 2: (0, np.array([0]))}

    def one_pass(trials):
        block = Block(codes, labels[trials], seeds, bin_of[trials])
        recent = trees._UncachedTrees(0, *(array[trials] for array in arrays))
        bases = [0.0] * len(trials)
        return dict(
            trees.Boosted(depth=2)._histograms(block, slice(None), recent, work, bases)
        )

    alone = {
        (trial, tree): one_pass([trial])[0, tree] for trial in range(4) for tree in work
    }
    monkeypatch.setattr(blocks, "_looked_up", Mock(wraps=blocks._looked_up))
    monkeypatch.setattr(trees, "tree_draws", Mock(wraps=tree_draws))
    np.testing.assert_equal(one_pass([0, 1, 2, 3]), alone)
    assert blocks._looked_up.call_count == 3 and trees.tree_draws.call_count == 2
