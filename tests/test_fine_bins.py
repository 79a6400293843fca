"""Tests that large histograms stay on the executors instead of being collected to the driver."""

from unittest.mock import Mock

from pyspark import RDD

from tickerloom.columns import TARGETS
from tickerloom.learning import trees


def test_large_bin_count_yields_same_trees_without_collecting_histograms(
    experiment, monkeypatch
):
    learner = trees.Boosted(trees=1, bins=256)
    with monkeypatch.context() as patch:
        patch.setattr(
            RDD, "treeReduce", Mock(side_effect=AssertionError("histograms collected"))
        )
        distributed_fits = experiment.fit_last(learner, TARGETS)
    monkeypatch.setattr(trees, "MAX_COLLECTED_SUMS", 1 << 40)
    for fit, expected in zip(
        distributed_fits, experiment.fit_last(learner, TARGETS), strict=True
    ):
        assert fit.model.node_rows(0) == expected.model.node_rows(0)
