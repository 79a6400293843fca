"""Adapt any ``pyspark.ml`` classifier, or a pipeline ending in one, to the learner interface.

The estimator receives each feature as a named column, a ``features`` vector (unless a stage
produces that column itself), and the target in its label column. Every fit uses a fresh copy of
the whole pipeline, so test rows cannot leak into preprocessing stages.
"""

import re
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.ml.feature import (
    UnivariateFeatureSelectorModel,
    VarianceThresholdSelectorModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.ml.tuning import (
    CrossValidator,
    CrossValidatorModel,
    TrainValidationSplit,
    TrainValidationSplitModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, ln, struct

from tickerloom.concurrency import run_concurrently
from tickerloom.learning.folds import feature_vector
from tickerloom.learning.learners import TrialCounts, Learner, Trial

Classifier = Learner | Estimator


@dataclass(frozen=True)
class FittedPipeline:
    """A fitted pipeline and its feature names. The score is the log-odds of label 1.

    Log-odds distinguish rows whose probabilities would round to 1. Scoring falls back to the
    margin if the classifier has no probabilities, and to the prediction if it has no margin.
    """

    threshold: ClassVar[float] = 0.0
    stages: PipelineModel
    features: tuple[str, ...]

    @property
    def classifier(self) -> Params:
        """The final stage of the pipeline."""
        return _flatten_stages(self.stages)[-1]

    def plain_inputs(self) -> list[int] | None:
        """Return the classifier's input feature indices, or None if a stage transforms values."""
        indices_by_col = {name: [i] for i, name in enumerate(self.features)}
        indices_by_col["features"] = list(range(len(self.features)))
        for stage in _flatten_stages(self.stages)[:-1]:
            match stage:
                case VectorAssembler():
                    indices = [
                        i for name in stage.getInputCols() for i in indices_by_col[name]
                    ]
                case (
                    UnivariateFeatureSelectorModel() | VarianceThresholdSelectorModel()
                ):
                    indices = [
                        indices_by_col[stage.getFeaturesCol()][i]
                        for i in sorted(stage.selectedFeatures)
                    ]
                case _:
                    return None
            indices_by_col[stage.getOutputCol()] = indices
        return indices_by_col.get(_get_param(self.classifier, "featuresCol"))

    def score(self, df: DataFrame) -> DataFrame:
        # Nest the original columns in a struct to avoid name collisions with pipeline columns.
        input_df = df.select(
            struct("*").alias("_row"), *_get_input_columns(self.stages, self.features)
        )
        score = _log_odds(self.classifier)
        return self.stages.transform(input_df).select("_row.*", score.alias("score"))


@dataclass(frozen=True)
class EstimatorLearner:
    """A learner that fits an estimator to trials concurrently. ``name`` labels it in results."""

    estimator: Estimator
    name: str

    def fit(
        self, dataset: DataFrame, trials: Mapping[Trial, TrialCounts]
    ) -> list[FittedPipeline]:
        pipeline = Pipeline(stages=[self.estimator])
        fit_tasks = [
            partial(_fit_pipeline, pipeline.copy(), dataset, trial) for trial in trials
        ]
        return run_concurrently(dataset.sparkSession, fit_tasks)


def as_learner(classifier: Classifier) -> Learner:
    """Wrap an estimator as a learner named after its final stage, such as ``naive_bayes``.

    Learners are returned unchanged.
    """
    if not isinstance(classifier, Estimator):
        return classifier
    class_name = type(_flatten_stages(classifier)[-1]).__name__
    return EstimatorLearner(
        classifier, re.sub("(?<=[a-z])(?=[A-Z])", "_", class_name).lower()
    )


def _fit_pipeline(
    pipeline: Pipeline, dataset: DataFrame, trial: Trial
) -> FittedPipeline:
    label_cols = {
        _get_param(stage, "labelCol") for stage in _flatten_stages(pipeline)
    } - {None} or {"label"}
    training_df = (
        dataset.filter(trial.fold.train)
        .select(
            feature_vector(trial.features),
            col(trial.target).cast("double").alias("_label"),
        )
        .dropna(subset="_label")
        .select(
            *_get_input_columns(pipeline, trial.features),
            *(col("_label").alias(name) for name in label_cols),
        )
    )
    return FittedPipeline(pipeline.fit(training_df), trial.features)


def _get_input_columns(pipeline: Params, features: tuple[str, ...]) -> list[Column]:
    """Derive the pipeline's input columns from a ``features`` array. Spark prunes unused ones."""
    columns = [expr(f"features[{i}] AS `{name}`") for i, name in enumerate(features)]
    if any(
        _get_param(stage, "outputCol") == "features"
        for stage in _flatten_stages(pipeline)
    ):
        return columns
    return [*columns, array_to_vector(col("features")).alias("features")]


def _flatten_stages(stage: Params) -> list[Params]:
    """Return the leaf stages in order, recursing into pipelines and hyperparameter tuners."""
    match stage:
        case Pipeline():
            children = stage.getStages()
        case PipelineModel():
            children = stage.stages
        case CrossValidator() | TrainValidationSplit():
            children = [stage.getEstimator()]
        case CrossValidatorModel() | TrainValidationSplitModel():
            children = [stage.bestModel]
        case _:
            return [stage]
    return [leaf for child in children for leaf in _flatten_stages(child)]


def _get_param(stage: Params, name: str) -> str | None:
    return (
        stage.getOrDefault(name)
        if stage.hasParam(name) and stage.isDefined(name)
        else None
    )


def _log_odds(classifier: Params) -> Column:
    probability_col = _get_param(classifier, "probabilityCol")
    raw_col = _get_param(classifier, "rawPredictionCol")
    if isinstance(classifier, NaiveBayesModel):
        log_likelihoods = vector_to_array(col(raw_col))
        return log_likelihoods[1] - log_likelihoods[0]
    if isinstance(classifier, LogisticRegressionModel) and raw_col:
        # Binomial models output [-log_odds, log_odds]; multinomial models output per-class margins.
        margins = vector_to_array(col(raw_col))
        is_binomial = len(classifier.interceptVector) == 1
        return margins[1] if is_binomial else margins[1] - margins[0]
    if probability_col:
        probabilities = vector_to_array(col(probability_col))
        p_negative, p_positive = (
            greatest(probabilities[i], lit(sys.float_info.min)) for i in (0, 1)
        )
        return ln(p_positive / p_negative)
    if raw_col:
        return vector_to_array(col(raw_col))[1]
    return col(_get_param(classifier, "predictionCol") or "prediction") - 0.5
