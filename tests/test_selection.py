"""Full-size ensembles, stored models, and the studies of features, models and periods."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from tests.support import column
from tickerloom.learning.histograms import best_splits
from tickerloom.learning.trees import Boosted, Forest
from tickerloom.storage import materialize


def test_a_hand_worked_split():
    # Three bins, two nodes and two candidates. The second node holds ones only.
    ones = [[[1, 0], [2, 1]], [[1, 0], [0, 1]], [[1, 3], [0, 0]]]
    rows = [[[2, 1], [2, 1]], [[2, 2], [0, 1]], [[2, 3], [0, 0]]]
    splits = best_splits(np.array([ones, rows]), penalty=0, min_weight=1)
    assert (splits.candidates[0], *splits.cuts, *splits.gains) == (1, 1, 2, 1.5, 0)
    assert splits.totals.tolist() == [[0, 3], [2, 0]]
    assert splits.weights.tolist() == [[3, 3], [2, 0]]
