"""The training stage probes the other models while the boosted one is still being fitted."""

from threading import Event
from unittest.mock import Mock

import pytest

from tickerloom.concurrency import run_once
from tickerloom.learning.experiment import Experiment
from tickerloom.learning.trees import Boosted
from tickerloom.plans import training


def test_permutation_importance_does_not_wait_for_boosting(
    spark, tmp_path, monkeypatch
):
    probed, fitted = Event(), []

    def fit(experiment, learner, targets):
        fitted.append(learner.name)
        if isinstance(learner, Boosted):
            raise InterruptedError(f"probed meanwhile: {probed.wait(30)}")
        return []

    def importance(rows, fits):
        probed.set()
        return rows

    monkeypatch.setattr(Experiment, "fit", fit)
    monkeypatch.setattr(training, "shuffle_importance", importance)
    monkeypatch.setattr(training, "learning_curves", lambda rows, *settings: rows)
    dataset = spark.range(1).selectExpr(
        "string(id) AS ticker", "DATE '2024-01-01' AS trade_date"
    )
    with pytest.raises(InterruptedError, match="probed meanwhile: True"):
        training.run_training(dataset, str(tmp_path), training.SINGLE_TARGET)
    assert sorted(fitted) == ["boosted", "forest", "logistic"]
    assert (tmp_path / "diagnostics" / "permutation_importance" / "_SUCCESS").exists()


def test_a_shared_action_that_fails_is_not_repeated():
    action = Mock(side_effect=ValueError("no fit"))
    shared = run_once(action)
    for _ in range(2):
        with pytest.raises(ValueError, match="no fit"):
            shared()
    assert action.call_count == 1
