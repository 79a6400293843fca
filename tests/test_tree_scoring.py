"""Fitted trees score rows as bit sets, with the scores of following each row."""

from unittest.mock import Mock

import numpy as np
import pytest

from tickerloom.learning import ensemble
from tickerloom.learning.ensemble import NO_SPLIT, TreeModel, descend
from tickerloom.learning.learners import ArrayModel


def make_random_trees(depth):
    """Twenty trees over six features, with some nodes that do not split."""
    random = np.random.default_rng(0)
    shape = (20, 1 << depth)
    features = random.integers(NO_SPLIT, 6, shape)
    features[:, 0] = NO_SPLIT
    thresholds = np.where(
        features == NO_SPLIT, np.inf, random.integers(1, 8, shape) / 8
    )
    return TreeModel(features, thresholds, *random.normal(size=(3, *shape)), 0.1, True)


def make_random_columns(n_rows, seed=1):
    """Values on and between the thresholds, and some that are not finite."""
    values = [*np.arange(17) / 16, np.nan, np.inf, -np.inf]
    return np.random.default_rng(seed).choice(values, (6, n_rows))


@pytest.mark.parametrize("n_rows", [0, 1, 1_003])
@pytest.mark.parametrize("depth", [1, 6, 8])
def test_shallow_trees_score_without_following_single_rows(depth, n_rows, monkeypatch):
    model = make_random_trees(depth)
    columns = make_random_columns(n_rows)
    expected = [
        values[descend(columns, np.arange(n_rows), *splits, depth)].tolist()
        for values, *splits in zip(model.values, model.features, model.thresholds)
    ]
    monkeypatch.setattr(ensemble, "descend", Mock(side_effect=AssertionError))
    assert [outputs.tolist() for outputs in model.tree_outputs(columns)] == expected


@pytest.mark.parametrize("n_families", [1, 4, 6])
@pytest.mark.parametrize("depth", [1, 8])
def test_one_walk_per_level_finds_the_scores_of_every_swap(
    depth, n_families, monkeypatch
):
    model = make_random_trees(depth)
    families = np.arange(6) % n_families
    columns = make_random_columns(1_003)
    donors = make_random_columns(1_003, seed=2)
    expected = ArrayModel.predict_swapped(model, columns, donors, families)
    monkeypatch.setattr(ensemble, "_detours", Mock(side_effect=AssertionError))
    assert (model.predict_swapped(columns, donors, families) == expected).all()
