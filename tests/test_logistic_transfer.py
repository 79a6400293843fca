"""Tests for how training rows are passed to ``mapInArrow`` in a Newton iteration."""

import numpy as np

from tickerloom.learning import logistic
from tickerloom.learning.folds import Fold
from tickerloom.learning.learners import Trial


def test_rows_are_sent_as_two_arrays_and_contribute_only_to_their_training_folds(
    spark, monkeypatch
):
    df = spark.range(10).selectExpr(
        "id", "id * 2 AS a", "1.5D AS b", "int(id % 2) AS y"
    )
    column_counts = []
    map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, *args):
        column_counts.append(len(input_df.columns))
        return map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    initial_model = logistic.LogisticModel(np.zeros(2), np.ones(2), np.zeros(3))
    models_by_trial = {
        Trial("y", Fold(n, f"id < {n}", "false"), ("a", "b")): initial_model
        for n in (4, 10)
    }
    sums = logistic._compute_loss_derivatives(df, models_by_trial)
    np.testing.assert_allclose(sums[:, :2], [[4 * np.log(2), -2], [10 * np.log(2), -5]])
    assert column_counts == [2]
