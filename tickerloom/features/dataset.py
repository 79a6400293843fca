"""The training table: 41 features, two forward returns and four labels per ticker and date."""

from pyspark.sql import DataFrame

from tickerloom.columns import (
    FEATURE_PERIOD,
    FEATURES,
    HORIZONS,
    KEY_COLUMNS,
    OUTCOMES,
    TIME_ORDER_COLUMNS,
    Period,
)
from tickerloom.concurrency import run_concurrently
from tickerloom.features import technical
from tickerloom.features.fundamentals import build_company_profiles, with_daily_ratios
from tickerloom.features.labels import (
    compute_label_cutoffs,
    with_forward_returns,
    with_label_date,
    with_labels,
)
from tickerloom.features.smoothing import with_smoothed_prices
from tickerloom.functions.dates import calendar_parts
from tickerloom.panel.assembly import join_companies
from tickerloom.sources.dated_tables import scan_period
from tickerloom.storage import materialize, materialize_bucketed

DATASET_COLUMNS = (*TIME_ORDER_COLUMNS, *OUTCOMES, *FEATURES)
# Preceding rows required before the longest window (60-day volatility) produces a value.
WARM_UP_ROWS = 60


def with_features(prices_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add all features, given the key columns, ``adj_close`` and forward-filled ``volume``.

    Unless already partitioned by ticker, the input is shuffled once, while it is still narrow.
    The hash join to the profiles (one per ticker) preserves row order, so wide rows are not sorted.
    """
    return (
        prices_df.transform(technical.with_trailing_returns)
        .transform(technical.with_volatility)
        .transform(technical.with_moving_averages)
        .transform(technical.with_relative_strength)
        .transform(technical.with_volume_zscore)
        .transform(join_companies, profiles_df.hint("shuffle_hash"))
        .transform(with_daily_ratios)
        .transform(with_smoothed_prices)
        .withColumns(calendar_parts())
    )


def build_candidate_rows(
    panel_df: DataFrame, period: Period = FEATURE_PERIOD
) -> DataFrame:
    """Build the dataset columns, ``label_date`` and ``sector`` from a materialized enriched panel.

    The panel is filtered to ``period`` first, so windows see no earlier rows. Incomplete rows are
    retained and count toward every threshold, z-score and rank. Prices are shuffled by ticker once
    and bucketed with their forward returns, then reused for the label thresholds and the features.
    """
    period_df = scan_period(panel_df, period)

    def with_outcomes(prices_df: DataFrame) -> DataFrame:
        return with_label_date(with_forward_returns(prices_df), max(HORIZONS))

    def materialize_returns_and_cutoffs() -> tuple[DataFrame, DataFrame]:
        returns_df = materialize_bucketed(
            period_df.select(*KEY_COLUMNS, "adj_close", "volume"),
            "ticker",
            with_outcomes,
        )
        return returns_df, materialize(compute_label_cutoffs(returns_df))

    (returns_df, cutoffs_df), profiles_df = run_concurrently(
        panel_df.sparkSession,
        [
            materialize_returns_and_cutoffs,
            lambda: materialize(build_company_profiles(period_df)),
        ],
    )
    labelled_df = with_labels(with_features(returns_df, profiles_df), bars=cutoffs_df)
    return labelled_df.select(*DATASET_COLUMNS, "label_date", "sector")


def filter_complete_rows(candidates_df: DataFrame) -> DataFrame:
    """Drop candidate rows with a missing feature or outcome."""
    return candidates_df.dropna(subset=DATASET_COLUMNS)


def build_ml_dataset(panel_df: DataFrame, period: Period = FEATURE_PERIOD) -> DataFrame:
    """Build the training table from a materialized enriched panel, with no null, NaN or infinity."""
    return filter_complete_rows(build_candidate_rows(panel_df, period)).select(
        *DATASET_COLUMNS
    )
