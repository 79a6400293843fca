"""Standardise features using statistics from the training rows only."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    lit,
    nullifzero,
    posexplode,
    sqrt,
    when,
)

from tickerloom.columns import FEATURES
from tickerloom.learning.folds import Fold, feature_vector
from tickerloom.operators.shape import label_at_index, alias_columns

_FEATURE_STATS = ("mean", "variance", "min", "max")


def compute_feature_moments(
    df: DataFrame, conditions: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's ``mean`` and population ``std`` over the rows matching each condition.

    ``subset`` is the condition index and ``measure`` is the feature index. Conditions overlap
    heavily, so each row is aggregated once, grouped by the combination of conditions it matches,
    and the moments of those few groups are then pooled. For a constant feature, the mean is
    exactly its value and the standard deviation is 0.
    """
    condition_flags = array(*map(expr, conditions)).cast("array<boolean>")
    partial_stats_df = (
        df.select(
            condition_flags.alias("met"),
            array_to_vector(feature_vector(features)).alias("features"),
        )
        .groupBy("met")
        .agg(
            Summarizer.metrics("count", *_FEATURE_STATS)
            .summary(col("features"))
            .alias("part")
        )
        .select("part.*", posexplode("met").alias("subset", "is_met"))
        .filter("is_met")
        .withColumns({name: vector_to_array(name) for name in _FEATURE_STATS})
        .select(
            "subset",
            "count",
            posexplode(arrays_zip(*_FEATURE_STATS)).alias("measure", "of"),
        )
        .select("subset", "measure", "count", "of.*")
    )
    feature_window = Window.partitionBy("subset", "measure")
    pooled_mean = F.sum(col("count") * col("mean")).over(feature_window) / F.sum(
        "count"
    ).over(feature_window)
    within_sum_sq = (col("count") - 1) * col("variance")
    between_sum_sq = col("count") * (col("mean") - col("pooled_mean")) ** 2
    has_variance = F.min("min") < F.max("max")
    moments = {
        "mean": when(has_variance, F.max("pooled_mean")).otherwise(F.min("min")),
        "std": when(
            has_variance, sqrt(F.sum(within_sum_sq + between_sum_sq) / F.sum("count"))
        ).otherwise(0.0),
    }
    pooled_df = partial_stats_df.withColumn("pooled_mean", pooled_mean)
    return pooled_df.groupBy("subset", "measure").agg(*alias_columns(moments))


def fit_scalers(
    df: DataFrame, conditions: Sequence[str], features: Sequence[str]
) -> np.ndarray:
    """Return the means and inverse standard deviations, shaped (2, n_conditions, n_features).

    Both are 0 for a constant feature.
    """
    scaler_params = np.zeros((2, len(conditions), len(features)))
    for subset_index, feature_index, mean, std in compute_feature_moments(
        df, conditions, features
    ).collect():
        if 0 < std < np.inf:
            scaler_params[:, subset_index, feature_index] = mean, 1 / std
    return scaler_params


def build_scaling_report(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Report the training mean and scale, and the scaled test mean and std, per fold and feature.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    conditions = [condition for fold in folds for condition in (fold.train, fold.test)]
    fold_numbers = [fold.number for fold in folds for _ in ("train", "test")]
    is_train = col("subset") % 2 == 0

    def get_moment(name: str, split_filter: Column) -> Column:
        return F.max(when(split_filter, col(name)))

    scale = coalesce(nullifzero(get_moment("std", is_train)), lit(1.0))
    aggregations = {
        "train_mean": get_moment("mean", is_train),
        "train_scale": scale,
        "test_scaled_mean": (
            get_moment("mean", ~is_train) - get_moment("mean", is_train)
        )
        / scale,
        "test_scaled_std": get_moment("std", ~is_train) / scale,
    }
    group_keys = {
        "fold": label_at_index("subset", fold_numbers).cast("int"),
        "feature": label_at_index("measure", FEATURES),
    }
    return (
        compute_feature_moments(df, conditions)
        .groupBy(*alias_columns(group_keys))
        .agg(*alias_columns(aggregations))
    )
