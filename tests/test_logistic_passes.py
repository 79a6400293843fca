"""Tests for a single Newton iteration over multiple logistic regression models."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from tests.brute_force import sigmoid
from tickerloom.learning import logistic


def test_targets_in_same_fold_share_scaled_features_and_get_separate_derivatives(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 200))
    labels = rng.integers(0, 2, (4, 200)).astype(float)
    labels[2, 150:] = labels[3] = np.nan
    mean, scale = rng.random((2, 3))
    models = [
        logistic.LogisticModel(mean, scale, weights)
        for weights in rng.normal(size=(4, 4))
    ]
    monkeypatch.setattr(logistic, "_terms", Mock(wraps=logistic._terms))
    batch = pa.record_batch([*features, *labels], list("abcdefg"))
    (sums,) = logistic._sum_partition_derivatives([batch], models)
    assert logistic._terms.call_count == 3

    design_matrix = np.c_[(features.T - mean) * scale, np.ones(200)]
    for actual, model, model_labels in zip(
        sums["sum"].to_numpy().reshape(4, -1), models, labels
    ):
        x = design_matrix[~np.isnan(model_labels)]
        y = model_labels[~np.isnan(model_labels)]
        probs = sigmoid(x @ model.weights)
        loss = -np.log(np.where(y == 1, probs, 1 - probs)).sum()
        hessian = (x.T * probs * (1 - probs)) @ x
        np.testing.assert_allclose(
            actual, np.r_[loss, (probs - y) @ x, hessian.ravel()]
        )
