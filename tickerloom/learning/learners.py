"""Trial definitions and the interfaces for learners and fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickerloom.columns import FEATURES
from tickerloom.evaluation.scored import DECISION_THRESHOLD
from tickerloom.learning.folds import Fold, any_of


class Trial(NamedTuple):
    """Specification of one model to fit: a target column, a fold and the feature columns."""

    target: str
    fold: Fold
    features: tuple[str, ...] = FEATURES

    @property
    def training_label(self) -> str:
        """SQL expression that returns the label for training rows and null otherwise."""
        return f"IF({self.fold.train}, {self.target}, NULL)"


class TrialCounts(NamedTuple):
    """Counts of a trial's training rows, positive training rows and test rows."""

    n_train: int
    n_positive: int
    n_test: int

    @property
    def positive_share(self) -> float:
        """Fraction of training rows in the positive class."""
        return self.n_positive / self.n_train


class Model(Protocol):
    """A fitted classifier that predicts label 1 for scores at or above ``threshold``."""

    threshold: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the positive-class ``score`` column to rows with a ``features`` array."""


class Learner(Protocol):
    """A classification algorithm and its hyperparameters."""

    name: str

    def fit(
        self, dataset: DataFrame, trials: Mapping[Trial, TrialCounts]
    ) -> list[Model]:
        """Fit one model per trial, in order. Each training set must contain both classes."""


class ArrayModel(ABC):
    """A model backed by NumPy arrays, so that one task can apply many models to the same rows.

    The score is the probability of label 1. ``columns`` always has shape (n_features, n_rows).
    """

    threshold: ClassVar[float] = DECISION_THRESHOLD

    @abstractmethod
    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's score, which must not depend on the other rows in the batch."""

    def predict_swapped(
        self, columns: np.ndarray, donors: np.ndarray, families: np.ndarray
    ) -> np.ndarray:
        """Score the rows once per family, replacing that family's features with ``donors`` values.

        ``families`` holds each feature's zero-based family index. The last row of the result
        holds the baseline scores, with no features replaced.
        """
        scores, permuted = [], columns.copy()
        for family in range(families.max() + 1):
            family_mask = families == family
            permuted[family_mask] = donors[family_mask]
            scores.append(self.predict(permuted))
            permuted[family_mask] = columns[family_mask]
        return np.array([*scores, self.predict(columns)])

    def for_tasks(self) -> Self:
        """Return the model with only the state needed for prediction."""
        return self

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column to rows with a ``features`` array."""
        model = self.for_tasks()

        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(model.predict(to_column_major(features)))

        return rows.withColumn("score", arrow_udf(score_batch, "double")("features"))


@dataclass(frozen=True)
class ConstantModel(ArrayModel):
    """A model that always predicts ``label``, used when the training set has only one class."""

    label: float

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return np.full(columns.shape[1], self.label, float)


def to_column_major(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to an array of shape (list_length, n_rows)."""
    return np.ascontiguousarray(
        list_array.flatten().to_numpy().reshape(len(list_array), -1).T
    )


def get_shared_features(trials: Iterable[Trial]) -> tuple[str, ...]:
    """Return the feature columns of a batch of trials or fits, which must all use the same ones."""
    (features,) = {trial.features for trial in trials}
    return features


def filter_training_rows(dataset: DataFrame, trials: Iterable[Trial]) -> DataFrame:
    """Keep the rows that are in the training set of at least one trial."""
    return dataset.filter(any_of(trial.fold.train for trial in trials))
