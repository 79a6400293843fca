"""Tests for MLlib estimators in cross-validation and diagnostics, on data with a known signal."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler

from tests import brute_force
from tickerloom.columns import FEATURES, MAIN_TARGET
from tickerloom.concurrency import run_concurrently
from tickerloom.evaluation.metrics import compute_classification_metrics
from tickerloom.learning import jobs
from tickerloom.learning.estimators import FittedPipeline
from tickerloom.learning.folds import feature_vector
from tickerloom.learning.trials import score_fits


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("custom"))


@pytest.fixture(scope="module")
def figures(spark, market_dir, work_dir):
    study_pdf = jobs.custom_model_study(spark, market_dir, work_dir).toPandas()
    return study_pdf.set_index(["result_name", "step_no", "measure"]).sort_index()


def naive_bayes_log_odds(train_pdf, test_pdf):
    non_constant_mask = [*(train_pdf[list(FEATURES)].nunique() > 1), False]
    x_train, x_test = (
        brute_force.standardize_with_intercept(train_pdf, pdf)[:, non_constant_mask]
        for pdf in (train_pdf, test_pdf)
    )

    def log_likelihood(label):
        x_class = x_train[train_pdf[MAIN_TARGET] == label]
        variance = x_class.var(axis=0) + 1e-9
        nll_terms = (x_test - x_class.mean(axis=0)) ** 2 / variance + np.log(variance)
        return np.log(len(x_class)) - nll_terms.sum(axis=1) / 2

    return log_likelihood(1) - log_likelihood(0)


def test_fold_metrics_match_reference_naive_bayes(figures, dataset_frame):
    assert len(figures) == 66
    for fold in (1, 2, 3):
        metrics = figures.loc["metrics", fold]
        (n_train,) = set(metrics["n_train"])
        test_pdf = dataset_frame[n_train:][: len(dataset_frame) // 4]
        scores = naive_bayes_log_odds(dataset_frame[:n_train], test_pdf)
        labels = test_pdf[MAIN_TARGET]
        expected = [
            np.mean((scores >= 0) == labels),
            brute_force.pairwise_auc(labels, scores),
        ]
        assert list(metrics["measure_value"][["accuracy", "roc_auc"]]) == pytest.approx(
            expected
        )


def test_diagnostics_detect_injected_signal(figures):
    importance = figures.loc[("importance", 3), "measure_value"]
    assert importance.idxmax() == "ret_1d" and importance["eps_growth_proxy"] == 0
    curve = figures.loc["learning_curve", "measure_value"].unstack()
    gap = curve["train_auc"] - curve["validation_auc"]
    assert gap[5] < gap[1] and curve["validation_auc"][5] > 0.6


def test_saved_pipeline_generates_picks_without_retraining(
    spark, market_dir, figures, work_dir
):
    picks_pdf = jobs.next_day_picks(spark, market_dir, f"{work_dir}/model").toPandas()
    ranked_pdf = picks_pdf.sort_values("score_rank")
    assert (
        picks_pdf["trade_date"].nunique() == 1
        and ranked_pdf["score"].is_monotonic_decreasing
    )
    # Only the saved pipeline outputs log-odds; a model trained by the job outputs probabilities.
    assert ranked_pdf["picked"].iloc[0] and ranked_pdf["score"].iloc[-1] < 0


@pytest.mark.parametrize("family", ["binomial", "multinomial"])
def test_logistic_log_odds_stay_linear_when_probabilities_saturate(spark, family):
    train_df = spark.range(0, 8, numPartitions=1).selectExpr(
        "double(id) AS x", "int(id > 3) AS label"
    )
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(family=family, maxIter=2)]
    ).fit(train_df)
    weights = model.stages[1].coefficientMatrix
    intercepts = model.stages[1].interceptVector
    signs = np.array([-1, 1][-len(intercepts) :])
    extreme_values = [-2000.0, -1000.0, 1000.0]
    test_df = spark.createDataFrame(
        [([x],) for x in extreme_values], "features array<double>"
    )
    scores = [
        row.score for row in FittedPipeline(model, ("x",)).score(test_df).collect()
    ]
    expected = signs @ (
        weights.toArray() * extreme_values + intercepts.toArray()[:, None]
    )
    np.testing.assert_allclose(scores, expected)


def test_pipelines_and_classifiers_work_without_adapter(spark, experiment):
    custom_stages = [
        VectorAssembler(inputCols=["ret_1d", "rsi_14"], outputCol="features"),
        LogisticRegression(maxIter=5, labelCol="outcome", probabilityCol="score"),
    ]
    estimators = [
        Pipeline(stages=custom_stages),
        LinearSVC(maxIter=8),
        DecisionTreeClassifier(),
    ]
    fits = run_concurrently(
        spark, [partial(experiment.fit_last, estimator) for estimator in estimators]
    )
    scored_df = score_fits(experiment.rows, [fit for (fit,) in fits])
    metrics = compute_classification_metrics(scored_df, ["model_name"]).collect()
    expected_names = {"logistic_regression", "linear_svc", "decision_tree_classifier"}
    assert {row.model_name for row in metrics} == expected_names
    assert all(row.roc_auc > 0.65 and row.accuracy > 0.6 for row in metrics)
