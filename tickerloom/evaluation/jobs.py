"""Jobs that evaluate the archived scores of earlier studies, by target, model and fold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.columns import KEY_COLUMNS, TOP_PERCENTS, target_name
from tickerloom.evaluation import (
    backtest,
    confusion,
    curves,
    estimates,
    metrics,
    over_time,
)
from tickerloom.evaluation.publishing import publish_results
from tickerloom.evaluation.scored import (
    MODEL_KEY,
    MODEL_FOLD_KEY,
    get_labelled_rows,
    get_scored_rows,
)
from tickerloom.evaluation.thresholds import tune_thresholds
from tickerloom.evaluation.top_fraction import get_top_rows
from tickerloom.operators.dedup import keep_last
from tickerloom.operators.shape import union_all
from tickerloom.sources.tables import read_table
from tickerloom.storage import scratch_path


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, ROC AUC, average precision, and precision in the top 10% and 20%."""
    return metrics.evaluate(_read_labelled_scores(spark, data_dir))


def approx_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC, average precision and the top-decile cutoff without sorting the rows."""
    return estimates.estimate_metrics(_read_labelled_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's five metrics across folds."""
    return metrics.summarize_folds(fold_metrics(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return confusion.class_report(_read_labelled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, both as counts and normalized by true class."""
    return confusion.confusion_cells(_read_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corner points of each exact ROC curve."""
    return curves.roc_points(_read_labelled_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every score threshold."""
    return curves.precision_recall_points(_read_labelled_scores(spark, data_dir))


def precision_at_k_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision at k, from the top 1% to the top 30% of scores."""
    return curves.precision_by_percent(_read_labelled_scores(spark, data_dir))


def top_fraction_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of each fold's rows by score, with their rank."""
    columns = ["row_no", *MODEL_FOLD_KEY, *KEY_COLUMNS, "score", "true_label"]
    top_df = get_top_rows(
        _read_labelled_scores(spark, data_dir).select(*columns),
        MODEL_FOLD_KEY,
        backtest.TOP_PERCENT,
    )
    return top_df.select(*columns, col("position").alias("score_rank"))


def top_k_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean return of each fold's top 10% by score with that of all its rows."""
    return backtest.pooled_backtest(_read_labelled_scores(spark, data_dir))


def daily_top_k_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded return of holding each date's top 10% for one day, before costs."""
    return backtest.daily_backtest(_read_next_day_scores(spark, data_dir))


def daily_net_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily strategy's returns and drawdowns net of a 0.1% transaction cost."""
    return backtest.daily_backtest_after_costs(_read_next_day_scores(spark, data_dir))


def daily_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between each model's scores and realized returns, per date."""
    scored = get_scored_rows(read_table(spark, data_dir, "archived_scores"))
    return over_time.compute_rank_correlation(scored, identity="row_no")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve over ten equal-width score bins."""
    return curves.calibration_points(_read_labelled_scores(spark, data_dir), MODEL_KEY)


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each fold's decision threshold on earlier folds and compare it with the default 0.5."""
    return tune_thresholds(_read_labelled_scores(spark, data_dir))


def monthly_model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy and ROC AUC, pooled across folds."""
    return over_time.compute_monthly_metrics(_read_labelled_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models with a paired t-test on daily ROC AUC."""
    return over_time.compute_paired_auc_ttest(_read_labelled_scores(spark, data_dir))


def export_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the metrics, their summary and the boosted model's last-fold backtest as CSV files.

    Returns the file contents in long format, one row per value. Summary rows have fold 0.
    """
    scored = _read_labelled_scores(spark, data_dir)
    boosted_backtest = backtest.pooled_backtest(
        scored.filter(col("model_name") == "boosted")
    )
    published = publish_results(
        work_dir or scratch_path(spark, "results"),
        metrics.evaluate(scored),
        keep_last(boosted_backtest, MODEL_KEY, "fold"),
    )
    published["summary"] = published["summary"].withColumn("fold", lit(0))
    return union_all(
        result.drop("n_rows", "n_folds")
        .unpivot(list(MODEL_FOLD_KEY), None, "measure", "measure_value")
        .select(lit(name).alias("result_name"), "*")
        for name, result in published.items()
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_rows(read_table(spark, data_dir, "archived_scores"))


def _read_next_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read next-day scores, deduplicated by model, date and ticker.

    Five-day targets are excluded because their returns overlap and cannot be compounded.
    """
    is_next_day = col("target_name").isin(
        [target_name(1, percent) for percent in TOP_PERCENTS]
    )
    scored = get_scored_rows(read_table(spark, data_dir, "archived_scores")).filter(
        is_next_day
    )
    return keep_last(scored.drop("fold"), [*MODEL_KEY, *KEY_COLUMNS], "row_no").drop(
        "row_no"
    )
