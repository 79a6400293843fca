"""Size and value measures from the company snapshot, both absolute and relative to peers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, ln, when

from tickerloom.columns import (
    KEY_COLUMNS,
    RANK_FEATURES,
    SECTOR_FEATURES,
    SNAPSHOT_COLUMNS,
)
from tickerloom.functions.numeric import relative_change, range_position, safe_divide
from tickerloom.operators.ranking import mean_ranks
from tickerloom.operators.series import ticker_window
from tickerloom.operators.zscores import compute_group_moments, with_zscores
from tickerloom.storage import materialize

SECTOR_MEASURES = ("log_mktcap", "pe", "pb", "ps", "ebitda_to_mktcap")
MEASURE_BY_SECTOR_FEATURE = dict(zip(SECTOR_FEATURES, SECTOR_MEASURES))

# Digits beyond this depend on floating-point summation order and could move a value across a tree's
# split threshold. After rounding, nearly every z-score is identical under any partitioning.
STABLE_DECIMALS = 11


def with_company_ratios(df: DataFrame) -> DataFrame:
    """Add the measures derived from the snapshot columns alone."""
    pb = col("pb")
    return df.withColumns(
        {
            "log_mktcap": ln("market_cap"),
            "ebitda_to_mktcap": safe_divide("ebitda", "market_cap"),
            "earnings_yield": safe_divide(lit(1.0), "pe"),
            "book_to_price": safe_divide(lit(1.0), "pb"),
            "sales_to_price": safe_divide(lit(1.0), "ps"),
            "debt_to_equity_proxy": when(pb < 1, 0.0).otherwise(pb - 1),
        }
    )


def with_daily_ratios(panel_df: DataFrame) -> DataFrame:
    """Add the ratios that compare snapshot values with the daily price or the previous row."""
    ratios = {
        "price_pos_in_52w": range_position("adj_close", "low_52w", "high_52w"),
        "roe_proxy": safe_divide(col("eps") * col("pb"), "adj_close"),
        "eps_growth_proxy": relative_change("eps", "_previous_eps"),
    }
    lagged_df = panel_df.withColumn("_previous_eps", lag("eps").over(ticker_window()))
    return lagged_df.withColumns(ratios).drop("_previous_eps")


def build_company_profiles(panel_df: DataFrame) -> DataFrame:
    """Return each ticker's snapshot values, ratios, sector z-scores and ranks.

    Expects a materialized enriched panel. Peer statistics pool all dates, so each ticker is
    weighted by its ``n_rows``. Snapshot values are constant across dates, so a ticker is ranked
    once with that weight instead of once per row.
    """
    grouped_by_ticker = panel_df.groupBy("ticker", "sector", *SNAPSHOT_COLUMNS)
    companies_df = with_company_ratios(
        materialize(grouped_by_ticker.agg(count("*").alias("n_rows")))
    )
    moments_df = materialize(
        compute_group_moments(
            with_company_ratios(panel_df), ["sector"], SECTOR_MEASURES
        )
    )
    ranks_df = mean_ranks(companies_df, "ticker", _rank_sort_keys(), weight="n_rows")
    return (
        with_zscores(companies_df, moments_df, ["sector"], MEASURE_BY_SECTOR_FEATURE)
        .withColumns({name: F.round(name, STABLE_DECIMALS) for name in SECTOR_FEATURES})
        .join(ranks_df, "ticker", "left")
    )


def compute_same_day_peer_features(panel_df: DataFrame) -> DataFrame:
    """Compute sector z-scores and ranks within each date of a materialized enriched panel."""
    ratios_df = with_company_ratios(panel_df)
    group_keys = ["trade_date", "sector"]
    moments_df = materialize(
        compute_group_moments(ratios_df, group_keys, SECTOR_MEASURES)
    )
    ranks_df = mean_ranks(ratios_df, "ticker", _rank_sort_keys(), by=["trade_date"])
    return (
        with_zscores(ratios_df, moments_df, group_keys, MEASURE_BY_SECTOR_FEATURE)
        .join(ranks_df, list(KEY_COLUMNS), "left")
        .select(*KEY_COLUMNS, *SECTOR_FEATURES, *RANK_FEATURES)
    )


def _rank_sort_keys() -> dict[str, Column]:
    """Return each rank's ascending sort key. Earnings yield is negated so the highest ranks first."""
    sort_keys = (col("log_mktcap"), col("pe"), col("pb"), -col("earnings_yield"))
    return dict(zip(RANK_FEATURES, sort_keys))
