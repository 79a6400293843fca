"""A materialized dataset and its walk-forward folds."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tickerloom.columns import MAIN_TARGET
from tickerloom.learning.estimators import Classifier
from tickerloom.learning.folds import (
    N_FOLDS,
    Fold,
    feature_columns,
    get_held_out_rows,
    row_folds,
)
from tickerloom.learning.time_order import get_latest_rows
from tickerloom.learning.trials import FittedModel, fit_trials, build_trials

EMPTY_FOLD = Fold(0, train="false", test="false")


@dataclass(frozen=True)
class Experiment:
    """The rows, folds and features used to train and test every model in a study."""

    rows: DataFrame
    folds: Sequence[Fold]
    features: tuple[str, ...]

    @classmethod
    def over(
        cls, dataset: DataFrame, n_folds: int = N_FOLDS, latest: int | None = None
    ) -> Self:
        """Split a materialized dataset, or its ``latest`` rows, into folds using all features."""
        df = dataset if latest is None else get_latest_rows(dataset, latest)
        return cls(df, row_folds(df, n_folds), feature_columns(dataset))

    @property
    def last_fold(self) -> Fold:
        """The fold with the most training rows, or an empty fold if there are none."""
        return self.folds[-1] if self.folds else EMPTY_FOLD

    def held_out(self) -> DataFrame:
        """Return the test rows of all folds, with a ``fold`` column."""
        return get_held_out_rows(self.rows, self.folds)

    def fit(
        self, learner: Classifier, targets: Sequence[str] = (MAIN_TARGET,)
    ) -> list[FittedModel]:
        """Fit one model per target and fold."""
        return fit_trials(
            learner, self.rows, build_trials(targets, self.folds, self.features)
        )

    def fit_last(
        self, learner: Classifier, targets: Sequence[str] = (MAIN_TARGET,)
    ) -> list[FittedModel]:
        """Fit one model per target on the last fold only."""
        return fit_trials(
            learner, self.rows, build_trials(targets, [self.last_fold], self.features)
        )
