"""Jobs for dataset splitting, model training, scoring and explainability.

Unless noted otherwise, jobs predict the main target: beating the next day's median return.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.audits.correlations import correlated_families
from tickerloom.columns import (
    FEATURES,
    FUNDAMENTAL_FEATURES,
    KEY_COLUMNS,
    MAIN_TARGET,
    OUTCOMES,
    RETURN_COLUMN_BY_TARGET,
    STUDY_PERIOD,
    TARGETS,
    TECHNICAL_FEATURES,
)
from tickerloom.evaluation.backtest import pooled_backtest, top_selection
from tickerloom.evaluation.metrics import evaluate
from tickerloom.evaluation.scored import MODEL_KEY
from tickerloom.features.dataset import build_candidate_rows, filter_complete_rows
from tickerloom.features.jobs import pit_accounting_features
from tickerloom.features.labels import with_forward_returns, with_labels
from tickerloom.features.technical import with_trailing_returns
from tickerloom.learning import (
    baselines,
    custom_study,
    folds,
    importance,
    selection,
    shapley,
)
from tickerloom.learning.estimators import Classifier
from tickerloom.learning.experiment import Experiment
from tickerloom.learning.learning_curve import learning_curves
from tickerloom.learning.logistic import Logistic, build_coefficient_table
from tickerloom.learning.look_ahead import compare_setups
from tickerloom.learning.loss_curve import loss_curves
from tickerloom.learning.model_store import load_model
from tickerloom.learning.out_of_bag import compare_with_test
from tickerloom.learning.picks import latest_picks, rank_latest
from tickerloom.learning.resolution import compare_resolutions
from tickerloom.learning.scaling import build_scaling_report
from tickerloom.learning.time_order import get_latest_rows, with_ordinal
from tickerloom.learning.trees import Boosted, Forest
from tickerloom.learning.trials import score_fits
from tickerloom.market import TableMarket
from tickerloom.operators.sampling import sample_exact
from tickerloom.operators.shape import alias_columns, union_all
from tickerloom.sources.dated_tables import write_date_partitioned
from tickerloom.sources.result_files import publish_csv
from tickerloom.storage import materialize, scratch_path, scratch_scope, write_table

BOOSTING_SAMPLE_ROWS = 300_000
EXPLANATION_SAMPLE_ROWS = 20_000
SAMPLE_SEED = 42
FEATURE_SETS = {
    "technical": TECHNICAL_FEATURES,
    "fundamental": FUNDAMENTAL_FEATURES,
    "standard": FEATURES,
    "extended": None,
}


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset with a time-ordered ordinal and the features in one array column."""
    features_df = (
        TableMarket(spark, data_dir)
        .dataset()
        .select(*KEY_COLUMNS, *OUTCOMES, folds.feature_vector())
    )
    return with_ordinal(materialize(features_df))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 150,000 training rows, renumbered from 0, for quick experiments."""
    dataset = TableMarket(spark, data_dir).dataset()
    outcome_cols = [RETURN_COLUMN_BY_TARGET[MAIN_TARGET], MAIN_TARGET]
    return with_ordinal(
        get_latest_rows(materialize(dataset.select(*KEY_COLUMNS, *outcome_cols)))
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to the training and test sets of three expanding-window folds."""
    experiment = _build_experiment(spark, data_dir, *KEY_COLUMNS)
    roles_df = folds.with_fold_roles(with_ordinal(experiment.rows), experiment.folds)
    return roles_df.select("fold", *KEY_COLUMNS, "ordinal", "fold_role")


def fold_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each walk-forward training and test set."""
    experiment = _build_experiment(spark, data_dir, *KEY_COLUMNS)
    return folds.summarize_fold_ranges(experiment.rows, experiment.folds)


def purged_date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date-aligned folds, purging training rows whose 5-day label overlaps the test set."""
    candidates_df = build_candidate_rows(TableMarket(spark, data_dir).feature_panel())
    complete_df = materialize(
        filter_complete_rows(candidates_df).select(*KEY_COLUMNS, "label_date")
    )
    roles_df = folds.with_fold_roles(complete_df, folds.purged_folds(complete_df))
    return roles_df.select("fold", *KEY_COLUMNS, "label_date", "fold_role")


def fold_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fold's scaling parameters and the drift of its standardised test features."""
    experiment = _build_experiment(spark, data_dir)
    return build_scaling_report(experiment.rows, experiment.folds)


def exact_size_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible samples of the last fold for cheap boosting and explainability runs."""
    experiment = _build_experiment(spark, data_dir, *KEY_COLUMNS)
    sample_specs = {
        "boosting": (experiment.last_fold.train, BOOSTING_SAMPLE_ROWS),
        "explanation": (experiment.last_fold.test, EXPLANATION_SAMPLE_ROWS),
    }
    numbered_df = with_ordinal(experiment.rows)
    return union_all(
        sample_exact(
            numbered_df.filter(condition), KEY_COLUMNS, size, SAMPLE_SEED
        ).select(lit(name).alias("sample_name"), *KEY_COLUMNS, "ordinal")
        for name, (condition, size) in sample_specs.items()
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients for every target and fold."""
    return build_coefficient_table(
        spark, _build_experiment(spark, data_dir).fit(Logistic(), TARGETS)
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test rows with a logistic model trained on the preceding rows."""
    return _walk_forward_scores(_build_experiment(spark, data_dir), Logistic())


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test rows with a random forest trained on the preceding rows."""
    return _walk_forward_scores(_build_experiment(spark, data_dir), Forest())


def forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the forest's out-of-bag ROC AUC overstates walk-forward AUC, per target."""
    return compare_with_test(_build_experiment(spark, data_dir), Forest())


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fold's test rows with boosted trees trained on the preceding rows."""
    return _walk_forward_scores(_build_experiment(spark, data_dir), Boosted())


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row with the random, momentum and buy-and-hold baselines."""
    baseline_cols = {
        f"{name}_{suffix}": column
        for name, rule in baselines.baseline_rules().items()
        for suffix, column in zip(("score", "prediction"), rule)
    }
    test_df = _build_experiment(
        spark, data_dir, *KEY_COLUMNS, MAIN_TARGET, "ret_1d"
    ).held_out()
    return test_df.select(
        "fold",
        *KEY_COLUMNS,
        col(MAIN_TARGET).alias("true_label"),
        *alias_columns(baseline_cols),
    )


def baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the momentum and buy-and-hold baselines for every target and fold."""
    test_df = _build_experiment(
        spark, data_dir, *KEY_COLUMNS, *OUTCOMES, "ret_1d"
    ).held_out()
    scored_df = baselines.score_baselines(test_df, TARGETS, ["momentum", "buy_hold"])
    return evaluate(scored_df).withColumnRenamed("n_rows", "n_test")


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether the top decile of rows by one-day return outperforms, using prices only."""
    prices_df = TableMarket(spark, data_dir).quotes("adj_close")
    returns_df = with_forward_returns(
        with_trailing_returns(prices_df, lengths=[1])
    ).drop("adj_close")
    labelled_df = materialize(with_labels(materialize(returns_df)))
    scored_df = baselines.per_target(labelled_df, TARGETS).select(
        "target_name",
        *KEY_COLUMNS,
        col("ret_1d").alias("score"),
        "true_label",
        "realized_return",
    )
    top_decile_df = top_selection(scored_df.dropna(), ["target_name"])
    return top_decile_df.drop("top_k").withColumnRenamed("precision", "precision_at_10")


def boosted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the boosted model's top decile on the last fold, for every target."""
    experiment = _build_experiment(spark, data_dir)
    scored_df = score_fits(experiment.rows, experiment.fit_last(Boosted(), TARGETS))
    return pooled_backtest(scored_df).withColumnRenamed("n_rows", "n_test")


def next_day_picks(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the latest date's tickers with a logistic model trained on all labelled history.

    If ``model_dir`` is given, skip training and use the model that a study saved there.
    """
    candidates_df = materialize(
        build_candidate_rows(TableMarket(spark, data_dir).feature_panel())
    )
    if model_dir is None:
        return latest_picks(Logistic(), candidates_df)
    model, features = load_model(spark, model_dir)
    return rank_latest(model, candidates_df, features or FEATURES)


def look_ahead_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model with and without leakage from pooled features and row folds."""
    market = TableMarket(spark, data_dir)
    quotes_df = market.quotes("adj_close", "volume", period=STUDY_PERIOD)
    return compare_setups(market.feature_panel(), quotes_df, Logistic())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and validation ROC AUC of logistic and forest models at five training sizes."""
    experiment = _build_experiment(spark, data_dir)
    train_df = experiment.rows.filter(experiment.last_fold.train)
    return learning_curves(train_df, [Logistic(), Forest()], [MAIN_TARGET]).drop(
        "target_name"
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss per boosting round on the last fold, to show when the model overfits."""
    experiment = _build_experiment(spark, data_dir)
    return loss_curves(experiment.rows, experiment.fit_last(Boosted())).drop(
        "target_name"
    )


def feature_set_study(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare logistic models using technical, fundamental and additional accounting features."""
    output_dir = work_dir or scratch_path(spark, "feature-sets")
    accounting_df = pit_accounting_features(spark, data_dir).dropna()
    extended_df = (
        TableMarket(spark, data_dir).dataset().join(accounting_df, list(KEY_COLUMNS))
    )
    experiment = Experiment.over(
        write_date_partitioned(extended_df, f"{output_dir}/extended_dataset")
    )
    metrics_df = selection.compare_feature_sets(
        experiment, FEATURE_SETS, "standard", Logistic()
    )
    return publish_csv(metrics_df, f"{output_dir}/metrics")


def model_selection_study(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Select the best of six models on the earlier folds, save it and test it once."""
    output_dir = work_dir or scratch_path(spark, "selection")
    return selection.select_model(
        _build_experiment(spark, data_dir), f"{output_dir}/model"
    )


def custom_model_study(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Report a classifier's fold metrics, learning curve and importances, and save the model.

    Accepts a ``pyspark.ml`` estimator or pipeline directly. Defaults to Gaussian naive Bayes.
    """
    results = custom_study.study_classifier(
        _build_experiment(spark, data_dir),
        classifier or custom_study.gaussian_naive_bayes(),
        work_dir or scratch_path(spark, "custom-model"),
    )
    return custom_study.one_row_per_figure(results)


def split_resolution_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 16 and 256 bins per feature for both tree models on the top-decile targets."""
    return compare_resolutions(
        _build_experiment(spark, data_dir), [Forest(), Boosted()]
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by split gain for the last fold's boosted model."""
    fits = _build_experiment(spark, data_dir).fit_last(Boosted())
    return importance.gain_importance(spark, fits).drop(*MODEL_KEY)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by permutation importance (last fold, logistic and forest)."""
    experiment = _build_experiment(spark, data_dir)
    fits = experiment.fit_last(Logistic()) + experiment.fit_last(Forest())
    return importance.shuffle_importance(experiment.rows, fits).drop("target_name")


def family_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grouped permutation importance for families of correlated features.

    Correlated features mask each other's importance, so they are permuted together. Families are
    derived from the training rows and ranked for the last fold's logistic and forest models.
    """
    experiment = _build_experiment(spark, data_dir)
    family_by_feature = correlated_families(
        experiment.rows.filter(experiment.last_fold.train)
    )
    fits = experiment.fit_last(Logistic()) + experiment.fit_last(Forest())
    importance_df = importance.shuffle_importance(
        experiment.rows, fits, top=len(FEATURES), family_of=family_by_feature
    )
    return importance_df.drop("target_name").withColumnRenamed("feature", "family")


def importance_comparison(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Compare a tree model's gain, Shapley and permutation importances to detect overfitting.

    Accepts tree, forest or boosting classifiers from this library or MLlib. Defaults to MLlib's
    gradient-boosted trees.
    """
    tree_classifier = classifier or custom_study.shallow_boosting()
    return custom_study.compare_importances(
        _build_experiment(spark, data_dir), tree_classifier
    ).drop(*MODEL_KEY)


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's log-odds contributions per feature and last-fold test row."""
    return shapley.contribution_rows(_compute_shapley_values(spark, data_dir)).drop(
        *MODEL_KEY
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their mean absolute Shapley value in the boosted model."""
    experiment = _build_experiment(spark, data_dir)
    importance_df = shapley.importance_of_fits(
        experiment.rows, experiment.fit_last(Boosted())
    )
    return importance_df.select("feature", "n_rows", "importance", "importance_rank")


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-row feature and Shapley values for the boosted model's top three features."""
    return shapley.contribution_dependence(
        _compute_shapley_values(spark, data_dir)
    ).drop(*MODEL_KEY)


def _build_experiment(spark: SparkSession, data_dir: str, *columns: str) -> Experiment:
    """Build the walk-forward experiment on the dataset, selecting only ``columns`` if given."""
    path = scratch_path(spark, "dataset")
    with scratch_scope(spark):
        dataset = TableMarket(spark, data_dir).dataset()
        materialized_df = (
            write_table(dataset.select(*columns), path)
            if columns
            else write_date_partitioned(dataset, path)
        )
    return Experiment.over(materialized_df)


def _walk_forward_scores(experiment: Experiment, learner: Classifier) -> DataFrame:
    scored_df = score_fits(experiment.rows, experiment.fit(learner))
    return scored_df.select("fold", *KEY_COLUMNS, "true_label", "score", "prediction")


def _compute_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    experiment = _build_experiment(spark, data_dir)
    return shapley.explain_fits(experiment.rows, experiment.fit_last(Boosted()))
