"""Model performance over time: monthly metrics, daily rank correlation and paired comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    sqrt,
    stddev_pop,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from tickerloom.evaluation.metrics import compute_classification_metrics
from tickerloom.evaluation.scored import MODEL_KEY
from tickerloom.operators.ranking import mean_ranks
from tickerloom.operators.shape import alias_columns
from tickerloom.storage import materialize

# Differences below this are floating-point noise.
EPSILON = 1e-12


def compute_monthly_metrics(scored: DataFrame) -> DataFrame:
    """Compute accuracy, ROC AUC and the month-over-month AUC change per model and month."""
    month_window = Window.partitionBy(*MODEL_KEY).orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    auc_change = when(
        is_consecutive, col("roc_auc") - lag("roc_auc").over(month_window)
    )
    with_month = scored.withColumn("month_start", trunc("trade_date", "month"))
    return compute_classification_metrics(
        with_month, [*MODEL_KEY, "month_start"]
    ).select(
        *MODEL_KEY,
        "month_start",
        "n_rows",
        (col("n_positive") / col("n_rows")).alias("positive_share"),
        "accuracy",
        "roc_auc",
        auc_change.alias("auc_change"),
    )


def compute_rank_correlation(scored: DataFrame, identity: str = "ticker") -> DataFrame:
    """Compute the information coefficient (Spearman's rho of score and return) per model and date.

    Rows with a missing return are dropped. The result is null if all scores or all returns are
    equal. ``identity`` is the column that uniquely identifies a row within a model and date.
    """
    group_keys = [*MODEL_KEY, "trade_date"]
    measures = {"by_score": col("score"), "by_return": col("realized_return")}
    ranks = mean_ranks(
        scored.dropna(subset="realized_return"), identity, measures, group_keys
    )
    stddev_product = stddev_pop("by_score") * stddev_pop("by_return")
    correlation = try_divide(covar_pop("by_score", "by_return"), stddev_product)
    return ranks.groupBy(*group_keys).agg(
        count("*").alias("n_rows"), correlation.alias("correlation")
    )


def compute_paired_auc_ttest(scored: DataFrame) -> DataFrame:
    """Run a paired t-test on daily ROC AUC for each pair of models with the same target.

    Rows are first aggregated to one AUC per model and date, so the self-join pairs models rather
    than individual rows.
    """
    daily_auc = materialize(
        compute_classification_metrics(scored, [*MODEL_KEY, "trade_date"])
        .select(*MODEL_KEY, "trade_date", "roc_auc")
        .dropna()
    )
    other_daily_auc = daily_auc.withColumnsRenamed(
        {"model_name": "rival_name", "roc_auc": "rival_auc"}
    )
    auc_diff = col("roc_auc") - col("rival_auc")
    diff_stddev = stddev_samp(auc_diff)
    aggregations = {
        "n_dates": count("*"),
        "n_wins": count_if(auc_diff > EPSILON),
        "n_losses": count_if(auc_diff < -EPSILON),
        "mean_gap": avg(auc_diff),
        "t_value": when(
            diff_stddev >= EPSILON, avg(auc_diff) * sqrt(count("*")) / diff_stddev
        ),
    }
    return (
        daily_auc.join(other_daily_auc, ["target_name", "trade_date"])
        .filter(col("model_name") < col("rival_name"))
        .groupBy(*MODEL_KEY, "rival_name")
        .agg(*alias_columns(aggregations))
    )
