"""The jobs that SQL cannot state, checked against each other and on held-out rows.

Ensembles are scaled down to the small market, and all jobs share one stored dataset.
"""

from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.support import get_sql_reference_results
from tickerloom.audits.jobs import approx_feature_quantiles
from tickerloom.columns import (
    FEATURES,
    KEY_COLUMNS,
    MAIN_TARGET,
    RETURN_COLUMN_BY_TARGET,
)
from tickerloom.evaluation.jobs import approx_fold_metrics
from tickerloom.evaluation.scored import MODEL_FOLD_KEY
from tickerloom.features.jobs import approx_label_thresholds
from tickerloom.learning import jobs
from tickerloom.learning.trees import Boosted, Forest
from tickerloom.market import TableMarket


@pytest.fixture
def run(spark, market_dir, experiment, monkeypatch):
    """Run a job on the made-up market and return its rows for pandas."""
    monkeypatch.setattr(TableMarket, "dataset", lambda market: experiment.rows)
    monkeypatch.setattr(jobs, "Boosted", partial(Boosted, trees=3))
    monkeypatch.setattr(
        jobs, "Forest", partial(Forest, trees=5, depth=3, features_per_split=30)
    )
    return lambda job: job(spark, market_dir).toArrow().to_pandas()


@pytest.mark.parametrize("job", [jobs.forest_scores, jobs.boosted_scores])
def test_tree_scores_cover_the_test_rows_and_beat_chance(run, dataset_frame, job):
    scored = run(job).merge(
        dataset_frame.tail(len(dataset_frame) // 4 * 3), on=list(KEY_COLUMNS)
    )
    assert scored["true_label"].equals(scored[MAIN_TARGET])
    for fold in (1, 2, 3):
        test = scored[scored["fold"] == fold]
        assert len(test) == len(dataset_frame) // 4
        assert brute_force.pairwise_auc(test["true_label"], test["score"]) > 0.6


def test_the_boosted_backtest_follows_from_the_boosted_scores(run, dataset_frame):
    backtest = run(jobs.boosted_backtest).set_index("target_name")
    test = (
        run(jobs.boosted_scores)
        .query("fold == 3")
        .merge(dataset_frame, on=list(KEY_COLUMNS))
    )
    best = test.sort_values(["score", "trade_date", "ticker"]).tail(len(test) // 10)
    strategy = backtest.loc[
        MAIN_TARGET, ["n_test", "n_selected", "strategy_mean_return"]
    ]
    assert list(strategy) == pytest.approx(
        [len(test), len(best), best["ret_1d_ahead"].mean()]
    )
    markets = {
        target: test[name].mean() for target, name in RETURN_COLUMN_BY_TARGET.items()
    }
    assert backtest["market_mean_return"].to_dict() == pytest.approx(markets)


def test_the_shapley_jobs_explain_one_and_the_same_model(run):
    contributions = run(jobs.shapley_contributions)
    means = contributions["contribution"].abs().groupby(contributions["feature"]).mean()
    ranking = run(jobs.shapley_importance).set_index("feature")
    assert ranking["importance"].to_dict() == pytest.approx(means.to_dict())
    pairs = run(jobs.shapley_dependence)
    assert set(pairs["feature"]) == set(ranking.query("importance_rank <= 3").index)
    assert len(pairs.merge(contributions)) == len(pairs) == 3 * ranking["n_rows"].max()


@pytest.mark.parametrize(
    ("job", "n_models"), [(jobs.tree_importance, 1), (jobs.permutation_importance, 2)]
)
def test_importances_list_twenty_features_led_by_the_signal(run, job, n_models):
    ranking = run(job)
    assert sorted(ranking["importance_rank"]) == sorted([*range(1, 21)] * n_models)
    assert set(ranking.query("importance_rank == 1")["feature"]) == {"ret_1d"}


def test_more_training_rows_narrow_the_gap_to_validation(run):
    curve = run(jobs.learning_curve).set_index(["model_name", "size_step"])
    gap = curve["train_auc"] - curve["validation_auc"]
    assert len(curve) == 10
    for model in ("logistic", "forest"):
        assert gap[model, 5] < gap[model, 1]
        assert curve.loc[(model, 5), "validation_auc"] > 0.65


def test_baseline_scores_follow_their_rules(run, dataset_frame):
    rows = run(jobs.baseline_scores).merge(dataset_frame, on=list(KEY_COLUMNS))
    assert len(rows) == len(dataset_frame) // 4 * 3
    assert rows["momentum_score"].equals(rows["ret_1d"])
    assert rows["momentum_prediction"].eq(rows["ret_1d"] > 0).all()
    assert rows["random_prediction"].eq(rows["random_score"] >= 0.5).all()
    assert rows[["buy_hold_score", "buy_hold_prediction"]].eq(1).all(axis=None)


def test_samples_come_from_their_side_of_the_last_fold(run, dataset_frame, monkeypatch):
    monkeypatch.setattr(jobs, "EXPLANATION_SAMPLE_ROWS", 100)
    drawn = run(jobs.exact_size_samples).groupby("sample_name")["ordinal"].agg(set)
    n_train = len(dataset_frame) - len(dataset_frame) // 4
    assert drawn["boosting"] == set(range(n_train))
    assert len(drawn["explanation"]) == 100 and min(drawn["explanation"]) >= n_train


def test_estimates_cover_the_same_groups_as_the_exact_results(
    run, market_dir, dataset_frame
):
    answers = get_sql_reference_results(market_dir)
    exact = answers.frame("fold_metrics").set_index(list(MODEL_FOLD_KEY)).sort_index()
    estimated = run(approx_fold_metrics).set_index(list(MODEL_FOLD_KEY)).sort_index()
    np.testing.assert_allclose(estimated["roc_auc"], exact["roc_auc"], atol=0.0006)
    np.testing.assert_allclose(estimated["pr_auc"], exact["pr_auc"], atol=0.004)

    counts = answers.frame("label_thresholds")[["trade_date", "horizon", "n_returns"]]
    thresholds = run(approx_label_thresholds)
    assert len(thresholds.merge(counts)) == len(thresholds) == len(counts)

    percentiles = run(approx_feature_quantiles)
    assert len(percentiles) == 99 * len(FEATURES)
    for row in percentiles.itertuples():
        values = dataset_frame[row.feature]
        share = row.percent_point / 100
        brute_force.assert_approx_quantile(values, row.quantile_value, share, 0.001)
