"""Approximate ranking metrics with bounded error, using two scans and no shuffle of scored rows.

Each group's scores are binned at 1,000 quantiles of its positives' scores. Each bin either holds
a single score, which adds no error, or at most a fraction ``s = 0.0012`` of the positives.
Regardless of the order within bins, the ROC AUC error is at most ``s / 2``. Average precision uses
the midpoint of each bin's best and worst case, so its error is at most
``s * (1 + ln(1 / s) / 4)``, which is under 0.004.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    expr,
    percentile_approx,
    try_divide,
    when,
)

from tickerloom.columns import KEY_COLUMNS
from tickerloom.evaluation.metrics import roc_auc_from_score_counts
from tickerloom.evaluation.scored import MODEL_FOLD_KEY
from tickerloom.functions.numeric import double_array_sql, safe_divide_or_default
from tickerloom.operators.bands import is_single_value_band, with_bands
from tickerloom.operators.joins import join_salted
from tickerloom.operators.shape import alias_columns

N_SCORE_BINS = 1_000
SKETCH_ACCURACY = 10_000


def estimate_metrics(
    scored: DataFrame, by: Sequence[str] = MODEL_FOLD_KEY
) -> DataFrame:
    """Return exact counts and approximate ROC AUC, PR AUC and top-decile cutoff per group."""
    positive_score = when(col("true_label") == 1, col("score"))
    probabilities = expr(
        double_array_sql(step / N_SCORE_BINS for step in range(N_SCORE_BINS + 1))
    )
    sketches = {
        "n_rows": count("*"),
        "cuts": array_distinct(
            percentile_approx(positive_score, probabilities, SKETCH_ACCURACY)
        ),
        "top10_cutoff": percentile_approx("score", 0.9, SKETCH_ACCURACY),
    }
    salt_columns = ["score", *(name for name in KEY_COLUMNS if name in scored.columns)]
    with_quantiles = join_salted(
        scored, scored.groupBy(*by).agg(*alias_columns(sketches)), by, salt_columns
    )
    histogram = (
        with_bands(with_quantiles, "score", "cuts", N_SCORE_BINS + 1)
        .groupBy(*by, "top10_cutoff", "band")
        .agg(count("*").alias("rows"), F.sum("true_label").alias("positives"))
    )

    rows = col("rows")
    positives = col("positives")
    asc_window = Window.partitionBy(*by).orderBy("band")
    desc_window = Window.partitionBy(*by).orderBy(desc("band"))
    cumulative_counts = {
        "rows_below": F.sum(rows).over(asc_window) - rows,
        "positives_below": F.sum(positives).over(asc_window) - positives,
        "selected": F.sum(rows).over(desc_window),
        "found": F.sum(positives).over(desc_window),
    }
    true_positives = col("found")
    n_selected = col("selected")
    best_case_precision = try_divide(true_positives, n_selected - rows + positives)
    worst_case_precision = (true_positives - positives + 1) / (
        n_selected - positives + 1
    )
    precision = when(is_single_value_band(), true_positives / n_selected).otherwise(
        (best_case_precision + worst_case_precision) / 2
    )
    aggregations = {
        "n_rows": F.sum(rows),
        "n_positive": F.sum(positives),
        "roc_auc": roc_auc_from_score_counts(),
        "pr_auc": safe_divide_or_default(
            F.sum(positives * precision), F.sum(positives), 0.0
        ),
        "top10_cutoff": F.max("top10_cutoff"),
    }
    return (
        histogram.withColumns(cumulative_counts)
        .groupBy(*by)
        .agg(*alias_columns(aggregations))
    )
