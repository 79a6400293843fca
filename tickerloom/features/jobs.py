"""Jobs that compute one family of labels or features, per ticker and date of the feature period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.columns import (
    ACCOUNTING_COLUMNS,
    FEATURE_PERIOD,
    KEY_COLUMNS,
    OUTCOMES,
    RANK_FEATURES,
    RATIO_FEATURES,
    SECTOR_FEATURES,
    STUDY_PERIOD,
)
from tickerloom.features import fundamentals, labels, point_in_time, technical
from tickerloom.features.label_store import LabelStore
from tickerloom.features.smoothing import MACD_COLUMNS, with_smoothed_prices
from tickerloom.functions.dates import calendar_parts
from tickerloom.market import TableMarket
from tickerloom.panel.assembly import (
    forward_fill_attributes,
    join_attributes_asof,
    join_companies,
)
from tickerloom.panel.corrections import CorrectedPriceTable
from tickerloom.panel.membership import compute_membership_changes, with_membership
from tickerloom.sources.tables import read_table
from tickerloom.storage import materialize, scratch_path


def outperformer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether the 1- and 5-row forward returns exceed the date's median and 90th percentile."""
    returns_df = materialize(
        labels.compute_forward_returns(_read_adj_close(spark, data_dir))
    )
    return labels.with_labels(returns_df).select(*KEY_COLUMNS, *OUTCOMES)


def member_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outperformer labels among each date's index members, to avoid survivorship bias."""
    changes_df = compute_membership_changes(
        read_table(spark, data_dir, "index_membership"), FEATURE_PERIOD
    )
    returns_df = labels.with_forward_returns(
        with_membership(_read_adj_close(spark, data_dir), changes_df)
    )
    members_df = materialize(
        returns_df.filter("is_member").drop("adj_close", "is_member")
    )
    return labels.with_labels(members_df).select(*KEY_COLUMNS, *OUTCOMES)


def label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of forward returns per date and horizon."""
    return labels.compute_exact_thresholds(
        materialize(labels.compute_forward_returns(_read_adj_close(spark, data_dir)))
    )


def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the label thresholds with a one-pass quantile sketch, within 0.1% of the true rank."""
    return labels.compute_approx_thresholds(
        labels.compute_forward_returns(_read_adj_close(spark, data_dir))
    )


def refresh_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply price corrections to the stored labels and return the inserted and relabelled rows."""
    base_dir = work_dir or scratch_path(spark, "labels")
    price_table = CorrectedPriceTable(spark, base_dir)
    label_store = LabelStore(spark, f"{base_dir}/labels")
    uncorrected_df = price_table.start_from(TableMarket(spark, data_dir).prices())
    if not label_store.table.exists():
        label_store.refresh(uncorrected_df.filter(FEATURE_PERIOD.covers()))
    corrected_df = price_table.merge(read_table(spark, data_dir, "price_corrections"))
    history_df = price_table.prices.lookup(
        corrected_df.filter(FEATURE_PERIOD.covers()).select("ticker")
    )
    adj_close_df = materialize(
        history_df.filter(FEATURE_PERIOD.covers()).select(*KEY_COLUMNS, "adj_close")
    )
    return (
        label_store.refresh(adj_close_df)
        .filter(col("change_kind") != "repriced")
        .select(*KEY_COLUMNS, "change_kind", "n_flipped", *OUTCOMES)
    )


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return over each ticker's last 1, 5 and 20 rows."""
    return technical.with_trailing_returns(_read_adj_close(spark, data_dir)).drop(
        "adj_close"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each ticker's last 20 and 60 daily returns."""
    daily_returns_df = technical.with_trailing_returns(
        _read_adj_close(spark, data_dir), lengths=[1]
    )
    return technical.with_volatility(daily_returns_df).drop("adj_close", "ret_1d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10- and 50-row moving averages and the ratio of the price to each."""
    return technical.with_moving_averages(_read_adj_close(spark, data_dir)).drop(
        "adj_close"
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the price with spans 10, 20 and 50."""
    return with_smoothed_prices(_read_adj_close(spark, data_dir), macd=None).drop(
        "adj_close"
    )


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-26-9 MACD line, signal and histogram."""
    return with_smoothed_prices(_read_adj_close(spark, data_dir), spans=()).select(
        *KEY_COLUMNS, *MACD_COLUMNS
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over each ticker's last 14 price changes."""
    return technical.with_relative_strength(_read_adj_close(spark, data_dir)).drop(
        "adj_close"
    )


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of forward-filled volume per ticker over the feature period."""
    filled_df = forward_fill_attributes(
        TableMarket(spark, data_dir).quotes("volume", period=STUDY_PERIOD)
    )
    return technical.with_volume_zscore(filled_df.filter(FEATURE_PERIOD.covers())).drop(
        "volume"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekday, month, and month-end and quarter-end flags."""
    return TableMarket(spark, data_dir).quotes().withColumns(calendar_parts())


def fundamental_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, value, range position and accounting proxies from the undated snapshot."""
    companies_df = fundamentals.with_company_ratios(
        TableMarket(spark, data_dir).companies()
    )
    panel_df = join_companies(
        _read_adj_close(spark, data_dir).repartition("ticker"), companies_df
    )
    return fundamentals.with_daily_ratios(panel_df).select(
        *KEY_COLUMNS, *RATIO_FEATURES
    )


def sector_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of five size and value measures over all rows of each ticker's sector."""
    return _load_profile_panel(spark, data_dir).select(
        *KEY_COLUMNS, "sector", *SECTOR_FEATURES
    )


def global_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each row by size and value across all tickers and dates."""
    return _load_profile_panel(spark, data_dir).select(*KEY_COLUMNS, *RANK_FEATURES)


def daily_peer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector z-scores and ranks within each date, to avoid leakage from later dates."""
    return fundamentals.compute_same_day_peer_features(
        _load_company_panel(spark, data_dir)
    )


def past_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume z-score and 52-week range from each ticker's history, without look-ahead."""
    prices_df = TableMarket(spark, data_dir).quotes(
        "adj_close", "volume", period=STUDY_PERIOD
    )
    return point_in_time.own_past_features(prices_df)


def pit_accounting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time accounting ratios from the figures published as of each date."""
    accounting_df = (
        TableMarket(spark, data_dir)
        .attributes()
        .select(*KEY_COLUMNS, *ACCOUNTING_COLUMNS)
    )
    return point_in_time.accounting_ratios(
        join_attributes_asof(_read_adj_close(spark, data_dir), accounting_df)
    )


def _read_adj_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableMarket(spark, data_dir).quotes("adj_close")


def _load_company_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    source = TableMarket(spark, data_dir)
    return materialize(join_companies(source.quotes(), source.companies()))


def _load_profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel_df = _load_company_panel(spark, data_dir)
    return join_companies(
        panel_df.select(*KEY_COLUMNS), fundamentals.build_company_profiles(panel_df)
    )
