"""Audit jobs for the input data and the training dataset."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.audits import correlations, coverage, premia, prices, signals
from tickerloom.columns import (
    ACCOUNTING_COLUMNS,
    FEATURE_PERIOD,
    KEY_COLUMNS,
    OUTCOMES,
    STUDY_PERIOD,
)
from tickerloom.features.dataset import build_candidate_rows, filter_complete_rows
from tickerloom.learning.folds import row_folds
from tickerloom.market import TableMarket
from tickerloom.panel.assembly import join_attributes_asof
from tickerloom.panel.membership import compute_membership_changes
from tickerloom.sources.tables import read_table
from tickerloom.storage import materialize


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows dropped on load, and the remaining invalid prices and date gaps, per ticker."""
    return prices.compute_quality_by_ticker(TableMarket(spark, data_dir).price_lines())


def approx_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw price data by year in a single pass, using approximate aggregates."""
    return prices.compute_yearly_profile(TableMarket(spark, data_dir).price_lines())


def pit_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an exact-date join leaves the clean panel's fundamentals null or stale."""
    market = TableMarket(spark, data_dir)
    fundamentals = market.attributes().select(*KEY_COLUMNS, *ACCOUNTING_COLUMNS)
    panel = join_attributes_asof(market.quotes(period=STUDY_PERIOD), fundamentals)
    return coverage.compare_exact_and_asof_joins(panel, ACCOUNTING_COLUMNS)


def survivorship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report index members missing from the study, and non-members included in it, per date."""
    market = TableMarket(spark, data_dir)
    changes = compute_membership_changes(
        read_table(spark, data_dir, "index_membership"), FEATURE_PERIOD
    )
    return coverage.compute_member_coverage(
        market.quotes(), changes, market.companies()
    )


def dataset_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why panel rows are excluded from the training dataset, per ticker."""
    market = TableMarket(spark, data_dir)
    return coverage.compute_attrition(
        build_candidate_rows(market.feature_panel()), market.companies()
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's class balance and mean return per class, by year and sector."""
    candidates = build_candidate_rows(TableMarket(spark, data_dir).feature_panel())
    return signals.compute_class_balance(filter_complete_rows(candidates))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each feature for each target."""
    return signals.compute_auc_per_feature(
        materialize(TableMarket(spark, data_dir).dataset())
    )


def signal_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-day returns by daily decile of the momentum, value and size signals."""
    dataset = TableMarket(spark, data_dir).dataset()
    signals_df = dataset.select("trade_date", *OUTCOMES, *signals.STYLE_SIGNALS)
    return signals.compute_decile_returns(materialize(signals_df))


def signal_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next-day return premia and t-statistics for momentum, volatility, size and value."""
    return premia.summarize_premia(
        premia.compute_daily_premia(TableMarket(spark, data_dir).dataset())
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test rows of each fold."""
    dataset = materialize(TableMarket(spark, data_dir).dataset())
    return signals.compute_drift_per_feature(dataset, row_folds(dataset))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations; collinear features make attributions ambiguous."""
    return correlations.pairwise_correlations(
        materialize(TableMarket(spark, data_dir).dataset())
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every feature, for inspecting tails and choosing bin edges."""
    return signals.compute_approx_percentiles(TableMarket(spark, data_dir).dataset())
