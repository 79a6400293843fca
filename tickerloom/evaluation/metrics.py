"""Exact ranking metrics per group, computed without binning, and their summary across folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, stddev_samp, try_divide

from tickerloom.concurrency import run_concurrently
from tickerloom.evaluation.scored import MODEL_KEY, MODEL_FOLD_KEY, count_by_score
from tickerloom.evaluation.top_fraction import compute_top_means
from tickerloom.functions.numeric import safe_divide_or_default
from tickerloom.operators.shape import alias_columns

METRICS = ("accuracy", "roc_auc", "pr_auc", "precision_at_10", "precision_at_20")
SUMMARY_DECIMALS = 3


def evaluate(scored: DataFrame, by: Sequence[str] = MODEL_FOLD_KEY) -> DataFrame:
    """Compute ``n_rows`` and all ``METRICS`` for each group."""
    classification_df, precision_df = run_concurrently(
        scored.sparkSession,
        [
            lambda: compute_classification_metrics(scored, by),
            lambda: precision_at(scored, by, (10, 20)),
        ],
    )
    return classification_df.join(precision_df, list(by)).select(
        *by, "n_rows", *METRICS
    )


def compute_classification_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_positive``, ``accuracy``, ``roc_auc`` and ``pr_auc`` per group.

    ``pr_auc`` is non-interpolated average precision, or 0 if there are no positives. MLlib's
    evaluator is not used because it interpolates the precision-recall curve and handles only one
    group at a time.
    """
    precision = col("true_positives") / col("n_selected")
    aggregations = {
        "n_rows": F.sum("rows"),
        "n_positive": F.sum("positives"),
        "accuracy": F.sum("hits") / F.sum("rows"),
        "roc_auc": roc_auc_from_score_counts(),
        "pr_auc": safe_divide_or_default(
            F.sum(col("positives") * precision), F.sum("positives"), 0.0
        ),
    }
    return count_by_score(scored, by).groupBy(*by).agg(*alias_columns(aggregations))


def roc_auc_from_score_counts() -> Column:
    """Aggregate per-score counts into ROC AUC, the probability a positive outscores a negative.

    Ties count as half, and a single-class group gives null. Pair counts are doubles because they
    overflow 64-bit integers at a few billion rows.
    """
    positives = col("positives").cast("double")
    negatives = col("rows") - positives
    negatives_outranked = col("rows_below") - col("positives_below") + negatives / 2
    return try_divide(
        F.sum(positives * negatives_outranked), F.sum(positives) * F.sum(negatives)
    )


def precision_at(
    scored: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute ``precision_at_<k>``, the mean label of each group's top ``k`` percent by score."""
    precisions = {f"precision_at_{k}": f"true_label_top_{k}" for k in percents}
    return compute_top_means(scored, by, percents, ["true_label"]).select(
        *by, *alias_columns(precisions)
    )


def summarize_folds(metrics: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Compute each metric's mean and sample standard deviation across equally weighted folds."""
    aggregations = {
        f"{metric}_{suffix}": bround(agg_func(metric), SUMMARY_DECIMALS)
        for metric in METRICS
        for suffix, agg_func in (("mean", avg), ("std", stddev_samp))
    }
    return metrics.groupBy(*by).agg(
        count("*").cast("int").alias("n_folds"), *alias_columns(aggregations)
    )
