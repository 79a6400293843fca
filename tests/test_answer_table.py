"""Tests that tree traversal uses a lookup table instead of row comparisons when bins are few."""

from unittest.mock import Mock

import numpy as np
import pytest

from tickerloom.learning import trees
from tickerloom.learning.ensemble import descend


@pytest.mark.parametrize("n_bins", [1, 2, 11, 16, 256])
def test_traversal_compares_rows_only_for_large_bin_counts(n_bins, monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (41, 1_003), np.uint8)
    features = rng.integers(0, 41, 64)
    thresholds = rng.integers(0, max(16, n_bins), 64, np.uint8)
    traverser = trees._TreeTraverser(bins)
    monkeypatch.setattr(np, "packbits", Mock(wraps=np.packbits))
    expected = descend(bins, np.arange(1_003), features, thresholds, 6)
    assert traverser.reached(features, thresholds, 6).tolist() == expected.tolist()
    assert np.packbits.called == (n_bins == 256)
