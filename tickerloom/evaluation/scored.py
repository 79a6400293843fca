"""Filtering, ranking and per-score counts for the scored table used by all evaluation.

A scored row has ``ticker``, ``trade_date``, ``true_label``, a finite ``score``, ``prediction`` and
``realized_return``, plus its grouping columns. Groups can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tickerloom.functions.numeric import finite_or_null, is_finite, top_count
from tickerloom.operators.ordering import number_rows
from tickerloom.operators.ranking import aggregate_by_value

MODEL_KEY = ("target_name", "model_name")
MODEL_FOLD_KEY = (*MODEL_KEY, "fold")
DECISION_THRESHOLD = 0.5


def predicted_class(score: str = "score") -> Column:
    """Return 1 if the score is at or above the decision threshold, else 0."""
    return (col(score) >= DECISION_THRESHOLD).cast("int")


def is_correct_prediction() -> Column:
    """Return whether the prediction equals the label."""
    return col("prediction") == col("true_label")


def get_scored_rows(archive: DataFrame) -> DataFrame:
    """Filter to rows with a finite score and add ``prediction``. The label may be unknown."""
    return archive.filter(is_finite("score")).withColumns(
        {
            "prediction": predicted_class(),
            "realized_return": finite_or_null("realized_return"),
        }
    )


def get_labelled_rows(archive: DataFrame) -> DataFrame:
    """Return the scored rows with a label of 0 or 1. Duplicates are retained."""
    return get_scored_rows(archive).filter(col("true_label").isin(0, 1))


def ranking_order(scored: DataFrame, by: Sequence[str]) -> list[Column]:
    """Return the sort order: score, then date, ticker and ``row_no`` if present, all descending."""
    sort_columns = [
        name
        for name in ("score", "trade_date", "ticker", "row_no")
        if name in scored.columns
    ]
    return [desc(name) for name in sort_columns if name not in by]


def with_score_position(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` in its group's ``ranking_order``, and the group's ``n_rows``."""
    return number_rows(scored, ranking_order(scored, by), by)


def is_in_top_percent(percent: int) -> Column:
    """Return whether a row from ``with_score_position`` is in its group's top ``percent``."""
    return col("position") <= top_count("n_rows", percent)


def count_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return counts per group and distinct score, treating each score as a threshold.

    ``rows``, ``positives`` and ``hits`` count rows with exactly that score. ``n_selected`` and
    ``true_positives`` count rows at or above it. ``rows_total`` and ``positives_total`` cover the
    whole group.
    """
    counts = {"rows": count("*"), "positives": F.sum("true_label")}
    return aggregate_by_value(
        scored, "score", by, counts, {"hits": count_if(is_correct_prediction())}
    ).withColumns(
        {
            "n_selected": col("rows_total") - col("rows_below"),
            "true_positives": col("positives_total") - col("positives_below"),
        }
    )
