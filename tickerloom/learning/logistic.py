"""Batched L2-regularised logistic regression on standardised features.

The objective is the summed log loss plus ``penalty`` times half the squared weights, with an
unpenalised intercept. Several features are nearly collinear, so MLlib's solver needs over a hundred
passes over the data per fit. Newton's method needs about six, shared by all targets and folds: in
each pass, every task sums the loss, gradient and Hessian of every fit over its partition, and Spark
aggregates the partial sums.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickerloom.learning.folds import feature_vector
from tickerloom.learning.learners import (
    ArrayModel,
    TrialCounts,
    Trial,
    to_column_major,
    get_shared_features,
    filter_training_rows,
)
from tickerloom.learning.scaling import fit_scalers
from tickerloom.learning.trials import FittedModel

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel(ArrayModel):
    """A fitted logistic regression model, with the intercept as the last element of ``weights``.

    ``unit`` is each feature's inverse standard deviation, or 0 for a constant feature.
    """

    mean: np.ndarray
    unit: np.ndarray
    weights: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        log_odds = np.full(columns.shape[1], self.weights[-1])
        for values, mean, slope in zip(
            columns, self.mean, self.weights[:-1] * self.unit
        ):
            log_odds += (values - mean) * slope
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-log_odds))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` using a native SQL expression, so the rows stay in the JVM."""
        slopes = self.weights[:-1] * self.unit
        terms = [
            f"(features[{index}] - {mean}D) * {slope}D"
            for index, (mean, slope) in enumerate(zip(self.mean, slopes))
        ]
        log_odds = " + ".join([f"{self.weights[-1]}D", *terms])
        return rows.withColumn("score", expr(f"1 / (1 + exp(-({log_odds})))"))


@dataclass(frozen=True)
class Logistic:
    """Logistic regression learner using Newton's method.

    A fit converges once the expected relative decrease in the objective is at most ``tolerance``.
    """

    name: ClassVar[str] = "logistic"
    penalty: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-8

    def fit(
        self, dataset: DataFrame, trials: Mapping[Trial, TrialCounts]
    ) -> list[LogisticModel]:
        solvers = {
            trial: _NewtonSearch(mean, inv_std, self.penalty)
            for trial, (mean, inv_std) in zip(
                trials, _fit_trial_scalers(dataset, list(trials))
            )
        }
        # Sort by fold so that consecutive trials can reuse the same design matrix.
        sorted_trials = sorted(trials, key=lambda trial: trial.fold.train)
        for _ in range(self.max_iterations):
            active_solvers = {
                trial: solvers[trial]
                for trial in sorted_trials
                if not solvers[trial].converged
            }
            if not active_solvers:
                break
            models_by_trial = {
                trial: solver.model() for trial, solver in active_solvers.items()
            }
            for solver, sums in zip(
                active_solvers.values(),
                _compute_loss_derivatives(dataset, models_by_trial),
            ):
                solver.advance(sums, self.tolerance)
        return [solver.model() for solver in solvers.values()]


def build_coefficient_table(
    spark: SparkSession, fits: Sequence[FittedModel]
) -> DataFrame:
    """Return each fit's standardised coefficients and intercept, skipping single-class fits."""
    rows = [
        (fit.target, fit.fold.number, term, float(weight), fit.n_train)
        for fit in fits
        if isinstance(fit.model, LogisticModel)
        for term, weight in zip((*fit.features, INTERCEPT), fit.model.weights)
    ]
    schema = "target_name string, fold int, term string, weight double, n_train bigint"
    return spark.createDataFrame(rows, schema)


class _NewtonSearch:
    """Newton solver state: the best weights and a candidate step, halved if the objective rises."""

    def __init__(self, mean: np.ndarray, unit: np.ndarray, penalty: float) -> None:
        self.mean, self.unit = mean, unit
        self.penalties = np.r_[np.full(len(mean), penalty), 0.0]
        self.best, self.step = np.zeros((2, len(self.penalties)))
        self.best_objective = np.inf
        self.converged = False

    def model(self) -> LogisticModel:
        return LogisticModel(self.mean, self.unit, self.best + self.step)

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        (loss,), gradient, hessian = np.split(sums, [1, 1 + len(self.best)])
        weights = self.best + self.step
        objective = loss + self.penalties @ weights**2 / 2
        if objective > self.best_objective:
            self.step = self.step / 2
            return
        gradient = gradient + self.penalties * weights
        hessian = hessian.reshape(len(weights), -1) + np.diag(self.penalties)
        self.best, self.best_objective = weights, objective
        self.step = np.linalg.solve(hessian, -gradient)
        self.converged = -gradient @ self.step / 2 <= tolerance * objective


def _fit_trial_scalers(
    dataset: DataFrame, trials: Sequence[Trial]
) -> list[tuple[np.ndarray, np.ndarray]]:
    conditions = list(dict.fromkeys(trial.fold.train for trial in trials))
    means, inv_stds = fit_scalers(
        filter_training_rows(dataset, trials), conditions, get_shared_features(trials)
    )
    scalers_by_condition = dict(zip(conditions, zip(means, inv_stds)))
    return [scalers_by_condition[trial.fold.train] for trial in trials]


def _compute_loss_derivatives(
    dataset: DataFrame, models_by_trial: Mapping[Trial, LogisticModel]
) -> np.ndarray:
    """Compute each trial's summed loss, gradient and flattened Hessian in a single pass.

    Rows are sent to Python as two array columns, which Spark serialises much faster than dozens of
    scalar columns.
    """
    labels_sql = ", ".join(
        f"coalesce(double({trial.training_label}), double('NaN'))"
        for trial in models_by_trial
    )
    sum_partition = partial(
        _sum_partition_derivatives, models=list(models_by_trial.values())
    )
    totals = (
        filter_training_rows(dataset, models_by_trial)
        .select(
            feature_vector(get_shared_features(models_by_trial)),
            expr(f"array({labels_sql}) AS labels"),
        )
        .mapInArrow(
            lambda batches: sum_partition(map(_expand_array_columns, batches)),
            "cell long, sum double",
        )
        .groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
    )
    return totals.sort_by("cell")["sum"].to_numpy().reshape(len(models_by_trial), -1)


def _expand_array_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Expand the batch's array columns into one column per element."""
    columns = [
        column for list_array in batch.columns for column in to_column_major(list_array)
    ]
    return pa.record_batch(columns, list(map(str, range(len(columns)))))


def _sum_partition_derivatives(
    batches: Iterator[pa.RecordBatch], models: Sequence[LogisticModel]
) -> Iterator[pa.RecordBatch]:
    n_terms = len(models[0].weights)
    sums = np.zeros((len(models), 1 + n_terms + n_terms**2))
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        features = np.array(columns[: n_terms - 1], float)
        cached_key = None
        for total, model, labels in zip(sums, models, columns[n_terms - 1 :]):
            train_mask = ~np.isnan(labels)
            if cached_key != (
                key := [
                    array.tobytes() for array in (train_mask, model.mean, model.unit)
                ]
            ):
                x = _terms(features, train_mask, model)
                cached_key = key
            y = labels[train_mask]
            log_odds = model.weights @ x
            softplus = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - softplus)
            # Use the form A @ A.T, for which NumPy computes only half of the symmetric result.
            weighted_x = x * np.sqrt(probability * (1 - probability))
            hessian = weighted_x @ weighted_x.T
            total += np.r_[
                softplus.sum() - y @ log_odds, x @ (probability - y), hessian.ravel()
            ]
    yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})


def _terms(
    features: np.ndarray, train_mask: np.ndarray, model: LogisticModel
) -> np.ndarray:
    """Build the standardised design matrix of shape (n_terms, n_train), with the intercept last."""
    train_features = (
        features if train_mask.all() else features.compress(train_mask, axis=1)
    )
    design_matrix = np.empty((len(train_features) + 1, train_features.shape[1]))
    np.subtract(train_features, model.mean[:, None], out=design_matrix[:-1])
    design_matrix[:-1] *= model.unit[:, None]
    design_matrix[-1] = 1
    return design_matrix
