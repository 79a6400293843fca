"""Fit one model type across many targets and folds of a stored dataset, and score the test rows."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tickerloom.columns import FEATURES, KEY_COLUMNS, RETURN_COLUMN_BY_TARGET
from tickerloom.concurrency import run_concurrently
from tickerloom.learning.ensemble import TreeModel
from tickerloom.learning.estimators import Classifier, FittedPipeline, as_learner
from tickerloom.learning.folds import Fold, any_of, feature_vector
from tickerloom.learning.imported_trees import import_trees
from tickerloom.learning.learners import (
    ArrayModel,
    TrialCounts,
    ConstantModel,
    Model,
    Trial,
    to_column_major,
    get_shared_features,
)
from tickerloom.operators.shape import label_at_index, alias_columns
from tickerloom.storage import materialize_parts

SCORED_SCHEMA = """
    target_name string, model_name string, fold int, n_train bigint, in_training boolean,
    ticker string, trade_date date, true_label int, realized_return double, score double,
    prediction int
"""
# Minimum number of rows that justifies the overhead of a separate task.
MIN_TASK_ROWS = 5_000


@dataclass(frozen=True)
class FittedModel:
    """A fitted model with its training metadata."""

    model_name: str
    target: str
    fold: Fold
    features: tuple[str, ...]
    n_train: int
    n_test: int
    model: Model

    def tag(self, df: DataFrame) -> DataFrame:
        """Prepend the ``target_name``, ``model_name``, ``fold`` and ``n_train`` columns."""
        return tag_fits(df.withColumn("fit", lit(0)), [self])

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns to a DataFrame with a ``features`` array."""
        prediction = (col("score") >= self.model.threshold).cast("int")
        return self.model.score(df).withColumn("prediction", prediction)

    def score_test_rows(self, dataset: DataFrame) -> DataFrame:
        """Score the fold's test rows and tag them with the training metadata."""
        test_df = dataset.filter(self.fold.test).select(
            expr(self.fold.train).alias("in_training"),
            *KEY_COLUMNS,
            col(self.target).cast("int").alias("true_label"),
            col(RETURN_COLUMN_BY_TARGET[self.target])
            .cast("double")
            .alias("realized_return"),
            feature_vector(self.features),
        )
        return self.tag(self.score(test_df).drop("features"))


def build_trials(
    targets: Sequence[str], folds: Sequence[Fold], features: tuple[str, ...] = FEATURES
) -> list[Trial]:
    """Return one trial for each combination of target and fold."""
    return [Trial(target, fold, features) for target in targets for fold in folds]


def fit_trials(
    classifier: Classifier, dataset: DataFrame, trials: Sequence[Trial]
) -> list[FittedModel]:
    """Fit each trial on exactly its training rows, skipping trials that have none.

    Trials that differ only in their test rows share one model.
    """
    learner = as_learner(classifier)
    counts_by_trial = {
        trial: counts
        for trial, counts in _count_rows(dataset, trials)
        if counts.n_train
    }
    first_by_key = {}
    canonical_trials = {
        trial: first_by_key.setdefault((trial.training_label, trial.features), trial)
        for trial in counts_by_trial
    }
    # Sort largest first so that the trials are balanced across tasks.
    sorted_trials = sorted(
        first_by_key.values(), key=lambda trial: -counts_by_trial[trial].n_train
    )
    two_class_trials = {
        trial: counts_by_trial[trial]
        for trial in sorted_trials
        if 0 < counts_by_trial[trial].positive_share < 1
    }
    models = (
        dict(zip(two_class_trials, learner.fit(dataset, two_class_trials)))
        if two_class_trials
        else {}
    )
    fits = []
    for trial, counts in counts_by_trial.items():
        model = models.get(
            canonical_trials[trial], ConstantModel(counts.positive_share)
        )
        fits.append(
            FittedModel(learner.name, *trial, counts.n_train, counts.n_test, model)
        )
    return fits


def score_fits(dataset: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Score the test rows of all fits into one materialized table. Fits must share their features.

    Array models and MLlib trees share a single scan. Every other model scans its own test rows.
    """
    if not fits:
        return dataset.sparkSession.createDataFrame([], SCORED_SCHEMA)
    array_fits, other_fits = partition_array_fits(dataset.sparkSession, fits)
    parts = [fit.score_test_rows(dataset) for fit in other_fits]
    return materialize_parts(
        [*parts, score_array_models(dataset, array_fits)] if array_fits else parts
    )


def score_array_models(dataset: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Score all array models in one pass, so each row is read and sent to Python only once."""
    inputs = list(
        dict.fromkeys(
            sql for fit in fits for sql in (fit.fold.test, *_passthrough_exprs(fit))
        )
    )
    test_df = dataset.filter(any_of(fit.fold.test for fit in fits)).select(
        feature_vector(get_shared_features(fits)),
        *(expr(f"{sql} AS input_{i}") for i, sql in enumerate(inputs)),
    )
    score_fn = partial(
        _score_batches, fits=broadcast_fits(dataset.sparkSession, fits), inputs=inputs
    )
    schema = """
        fit long, in_training boolean, ticker string, trade_date date, true_label int,
        realized_return double, score double, prediction int
    """
    return tag_fits(test_df.mapInArrow(score_fn, schema), fits)


def partition_array_fits(
    spark: SparkSession, fits: Sequence[FittedModel]
) -> tuple[list[FittedModel], list[FittedModel]]:
    """Split the fits into array models (including convertible MLlib trees) and all others."""
    import_jobs = {
        i: partial(import_trees, spark, fit.model)
        for i, fit in enumerate(fits)
        if isinstance(fit.model, FittedPipeline)
    }
    imported_models = dict(
        zip(import_jobs, run_concurrently(spark, import_jobs.values()))
    )
    fits = [
        replace(fit, model=imported_models.get(i) or fit.model)
        for i, fit in enumerate(fits)
    ]
    return (
        [fit for fit in fits if isinstance(fit.model, ArrayModel)],
        [fit for fit in fits if not isinstance(fit.model, ArrayModel)],
    )


def get_tree_fits(
    spark: SparkSession, fits: Sequence[FittedModel]
) -> list[FittedModel]:
    """Return the tree model fits. Raise ``ValueError`` if a model is not convertible to arrays."""
    array_fits, other_fits = partition_array_fits(spark, fits)
    if other_fits:
        name = other_fits[0].model_name
        raise ValueError(
            f"{name} is not a tree model of moderate depth on unchanged features"
        )
    return [fit for fit in array_fits if isinstance(fit.model, TreeModel)]


def broadcast_fits(spark: SparkSession, fits: Sequence[FittedModel]) -> Broadcast:
    """Broadcast array model fits, whose size depends on hyperparameters and not on data volume."""
    return spark.sparkContext.broadcast(
        [replace(fit, model=fit.model.for_tasks()) for fit in fits]
    )


def tag_fits(df: DataFrame, fits: Sequence[FittedModel]) -> DataFrame:
    """Replace the ``fit`` column, an index into ``fits``, with the ``FittedModel.tag`` columns."""
    tags = {
        "target_name": label_at_index("fit", (fit.target for fit in fits)),
        "model_name": label_at_index("fit", (fit.model_name for fit in fits)),
        "fold": label_at_index("fit", (fit.fold.number for fit in fits)),
        "n_train": label_at_index("fit", (fit.n_train for fit in fits)).cast("long"),
    }
    return (
        df.withColumn("fit", col("fit").cast("int"))
        .select(*alias_columns(tags), "*")
        .drop("fit")
    )


def get_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for ``n_rows`` rows, capped at the default parallelism."""
    return min(
        spark.sparkContext.defaultParallelism, math.ceil(max(1, n_rows) / MIN_TASK_ROWS)
    )


def _passthrough_exprs(fit: FittedModel) -> list[str]:
    """Return SQL expressions for the dataset columns passed through to the scored output."""
    return [
        fit.fold.train,
        *KEY_COLUMNS,
        f"int({fit.target})",
        f"double({RETURN_COLUMN_BY_TARGET[fit.target]})",
    ]


def _score_batches(
    batches: Iterator[pa.RecordBatch], fits: Broadcast, inputs: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    column_names = [
        "fit",
        "in_training",
        *KEY_COLUMNS,
        "true_label",
        "realized_return",
        "score",
        "prediction",
    ]
    for batch in batches:
        features, columns_by_expr = to_column_major(batch["features"]), dict(
            zip(inputs, batch.columns[1:])
        )
        for fit_id, fit in enumerate(fits.value):
            test_idx = np.flatnonzero(
                columns_by_expr[fit.fold.test].to_numpy(zero_copy_only=False)
            )
            if len(test_idx):
                scores = fit.model.predict(features.take(test_idx, axis=1))
                passthrough = [
                    columns_by_expr[sql].take(test_idx)
                    for sql in _passthrough_exprs(fit)
                ]
                predictions = (scores >= fit.model.threshold).astype(np.int32)
                fit_ids = np.full(len(test_idx), fit_id)
                yield pa.record_batch(
                    [fit_ids, *passthrough, scores, predictions], column_names
                )


def _count_rows(
    dataset: DataFrame, trials: Sequence[Trial]
) -> list[tuple[Trial, TrialCounts]]:
    count_exprs = [
        f"array(count({t.training_label}), sum({t.training_label}), count_if({t.fold.test}))"
        for t in trials
    ]
    filtered_df = dataset.filter(
        any_of(sql for trial in trials for sql in (trial.fold.train, trial.fold.test))
    )
    results = filtered_df.selectExpr(*count_exprs).first() if trials else []
    return [(trial, TrialCounts(*result)) for trial, result in zip(trials, results)]
