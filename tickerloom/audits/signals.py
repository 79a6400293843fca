"""Diagnostics for the training dataset's labels and features, run before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide, when

from tickerloom.columns import FEATURES, MAIN_TARGET, RETURN_COLUMN_BY_TARGET, TARGETS
from tickerloom.functions.numeric import integer_divide
from tickerloom.learning.baselines import per_target
from tickerloom.learning.folds import Fold
from tickerloom.operators.ranking import aggregate_by_value
from tickerloom.operators.shape import label_at_index, alias_columns, unpivot
from tickerloom.operators.sketches import sketch_percentiles
from tickerloom.operators.sorted_runs import largest_gaps, rank_sums

# Classic momentum, value and size signals.
STYLE_SIGNALS = (
    "ret_1d",
    "ret_5d",
    "ret_20d",
    "earnings_yield",
    "book_to_price",
    "sales_to_price",
    "log_mktcap",
)
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def compute_class_balance(
    dataset: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Compute the positive rate and each class's mean return per target, year and ``sector``."""
    label = col("true_label")
    realized_return = col("realized_return")
    aggregations = {
        "n_rows": count("*"),
        "n_positive": F.sum(label),
        "positive_share": avg(label),
        "positive_mean_return": avg(when(label == 1, realized_return)),
        "negative_mean_return": avg(when(label == 0, realized_return)),
    }
    year = F.year("trade_date").alias("trade_year")
    return (
        per_target(dataset, targets)
        .groupBy("target_name", year, "sector")
        .agg(*alias_columns(aggregations))
    )


def compute_auc_per_feature(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature in a materialized dataset.

    The AUC is derived from the mean rank of the positives (Mann-Whitney U), so each feature is
    ranked once for all targets.
    """
    rank_sums_df = rank_sums(
        dataset, features, [col(target) == 1 for target in targets]
    )
    n_positive = col("n_members")
    n_negative = col("n_rows") - col("n_members")
    mean_negatives_below = try_divide("rank_sum", n_positive) - (n_positive + 1) / 2
    output_columns = {
        "target_name": label_at_index("subset", targets),
        "feature": label_at_index("measure", features),
        "n_positive": n_positive,
        "n_negative": n_negative,
        "roc_auc": try_divide(mean_negatives_below, n_negative),
    }
    return rank_sums_df.select(*alias_columns(output_columns))


def compute_decile_returns(
    dataset: DataFrame, signals: Sequence[str] = STYLE_SIGNALS
) -> DataFrame:
    """Compute next-day return and hit rate by each signal's daily decile in a materialized dataset.

    Ties share a decile. ``mean_return`` weights dates equally; ``hit_rate`` weights rows equally.
    """
    next_return = RETURN_COLUMN_BY_TARGET[MAIN_TARGET]
    long_df = unpivot(dataset, ["trade_date", next_return, MAIN_TARGET], signals)
    outcomes = {"earned": F.sum(next_return), "hits": F.sum(MAIN_TARGET)}
    value_counts = aggregate_by_value(
        long_df, "value", ["measure", "trade_date"], {"rows": count("*")}, outcomes
    )
    decile = 1 + integer_divide(10 * col("rows_below"), col("rows_total")).cast("int")
    aggregations = {
        "n_rows": F.sum("rows"),
        "n_dates": count("*"),
        "mean_return": avg(col("earned") / col("rows")),
        "hit_rate": F.sum("hits") / F.sum("rows"),
    }
    return (
        value_counts.groupBy("measure", "trade_date", decile.alias("decile"))
        .agg(*(F.sum(name).alias(name) for name in ("rows", *outcomes)))
        .groupBy(label_at_index("measure", signals).alias("signal_name"), "decile")
        .agg(*alias_columns(aggregations))
    )


def compute_drift_per_feature(
    dataset: DataFrame, folds: Sequence[Fold], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Measure feature drift between each fold's training and test rows in a materialized dataset.

    ``distance`` is the Kolmogorov-Smirnov statistic, the largest gap between the two cumulative
    distributions, from 0 to 1. Each feature is sorted once for all folds.
    """
    if not folds:
        return dataset.sparkSession.createDataFrame(
            [], "fold int, feature string, distance double"
        )
    train_test_filters = [(expr(fold.train), expr(fold.test)) for fold in folds]
    return largest_gaps(dataset, features, train_test_filters).select(
        label_at_index("pair", (fold.number for fold in folds)).alias("fold"),
        label_at_index("measure", features).alias("feature"),
        col("gap").alias("distance"),
    )


def compute_approx_percentiles(
    dataset: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature in one pass, with at most 0.1% rank error."""
    return sketch_percentiles(dataset, features, SKETCH_ACCURACY).select(
        label_at_index("measure", features).alias("feature"),
        col("percent").alias("percent_point"),
        col("value").alias("quantile_value"),
        "n_rows",
    )
