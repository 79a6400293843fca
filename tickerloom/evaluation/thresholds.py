"""Tune a decision threshold on earlier folds and evaluate it on the next fold.

With a 10% positive rate, few scores reach 0.5, so the default threshold predicts few positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tickerloom.evaluation.scored import DECISION_THRESHOLD, MODEL_KEY
from tickerloom.functions.numeric import safe_divide_or_default
from tickerloom.operators.joins import join_salted
from tickerloom.operators.ranking import aggregate_by_value
from tickerloom.operators.shape import alias_columns
from tickerloom.storage import materialize

DECIMAL_SCALE_SQL = f"{10**18}BD"


def tune_thresholds(scored: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Select and evaluate the threshold that maximizes F1 on earlier folds, per group and ``fold``.

    Every distinct score in the earlier folds is a candidate, and ties go to the highest. A fold is
    omitted if its earlier folds have no positives. ``default_f1`` is the F1 at a threshold of 0.5.
    """
    fold_keys = [*by, "fold"]
    score_counts = materialize(
        scored.groupBy(*fold_keys, "score").agg(
            count("*").alias("rows"), F.sum("true_label").alias("positives")
        )
    )
    fold_sizes = materialize(
        score_counts.groupBy(*fold_keys).agg(F.sum("rows").alias("n_rows"))
    )
    thresholds = _select_best_thresholds(
        _expand_to_later_folds(score_counts, fold_sizes, by), fold_keys
    ).join(fold_sizes, fold_keys)

    def sum_flagged(count_column: str, threshold: Column | float) -> Column:
        return F.sum(when(col("score") >= threshold, col(count_column)).otherwise(0))

    def f1(threshold: Column | float) -> Column:
        true_positives = sum_flagged("positives", threshold)
        n_flagged = sum_flagged("rows", threshold)
        return safe_divide_or_default(
            2 * true_positives, n_flagged + F.sum("positives"), 0.0
        )

    tuned_threshold = col("threshold")
    aggregations = {
        "n_flagged": sum_flagged("rows", tuned_threshold),
        "test_precision": safe_divide_or_default(
            sum_flagged("positives", tuned_threshold),
            sum_flagged("rows", tuned_threshold),
            0.0,
        ),
        "test_recall": safe_divide_or_default(
            sum_flagged("positives", tuned_threshold), F.sum("positives"), 0.0
        ),
        "test_f1": f1(tuned_threshold),
        "default_f1": f1(DECISION_THRESHOLD),
    }
    with_thresholds = join_salted(score_counts, thresholds, fold_keys, spread=["score"])
    return with_thresholds.groupBy(*thresholds.columns).agg(
        *alias_columns(aggregations)
    )


def _expand_to_later_folds(
    score_counts: DataFrame, fold_sizes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replicate each fold's score counts for every later fold, keyed by the later fold's number."""
    later_folds = fold_sizes.select(*by, col("fold").alias("later"))
    fold_pairs = fold_sizes.join(later_folds, list(by)).filter(
        col("fold") < col("later")
    )
    replicated = join_salted(score_counts, fold_pairs, [*by, "fold"], spread=["score"])
    return replicated.select(
        *by, col("later").alias("fold"), "score", "rows", "positives"
    )


def _select_best_thresholds(
    history_counts: DataFrame, fold_keys: Sequence[str]
) -> DataFrame:
    counts = {"rows": F.sum("rows"), "positives": F.sum("positives")}
    # Distinct ratios of large counts can round to the same double, so compare 36 decimal digits.
    best_threshold_sql = f"""max(struct(
        hits * {DECIMAL_SCALE_SQL} div size AS digits, hits * {DECIMAL_SCALE_SQL} % size * {DECIMAL_SCALE_SQL} div size AS further,
        score, 2 * hits / size AS f1
    )) AS best"""
    return (
        aggregate_by_value(history_counts, "score", fold_keys, counts)
        .selectExpr(
            "*",
            "positives_total - positives_below AS hits",
            "rows_total - rows_below + positives_total AS size",
        )
        .filter("positives > 0")
        .groupBy(*fold_keys, col("rows_total").alias("n_history"))
        .agg(expr(best_threshold_sql))
        .selectExpr(
            *fold_keys, "n_history", "best.score AS threshold", "best.f1 AS history_f1"
        )
    )
