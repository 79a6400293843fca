"""Forward returns, and labels for the tickers that outperform their peers on each date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    lead,
    percentile_approx,
)

from tickerloom.columns import (
    HORIZONS,
    KEY_COLUMNS,
    TOP_PERCENTS,
    forward_return_name,
    target_name,
)
from tickerloom.features.technical import with_returns
from tickerloom.operators.quantiles import daily_quantiles
from tickerloom.operators.series import ticker_window
from tickerloom.operators.shape import label_at_index, unpivot

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def with_forward_returns(
    prices_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add ``ret_<h>d_ahead``, the return over the ticker's next ``h`` rows."""
    return with_returns(
        prices_df, {forward_return_name(horizon): horizon for horizon in horizons}
    )


def compute_forward_returns(
    prices_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return only the key columns and forward returns of each price row."""
    return with_forward_returns(prices_df, horizons).select(
        *KEY_COLUMNS, *map(forward_return_name, horizons)
    )


def with_label_date(prices_df: DataFrame, horizon: int) -> DataFrame:
    """Add ``label_date``, the date ``horizon`` rows ahead, when the forward return becomes known."""
    return prices_df.withColumn(
        "label_date", lead("trade_date", horizon).over(ticker_window())
    )


def compute_label_cutoffs(
    returns_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each date's label cutoffs, as ``bar_<target>``, from materialized forward returns.

    The cutoff is the order statistic at or just below the quantile. No return lies between the
    two, so this gives the same labels without interpolation error.
    """
    percentiles = [100 - top_percent for top_percent in TOP_PERCENTS]
    quantiles_df = daily_quantiles(
        returns_df, [forward_return_name(h) for h in horizons], percentiles
    )
    cutoff_exprs = [
        expr(
            f"max(IF(measure = {index}, lower_{100 - top_percent}, NULL)) AS bar_{target_name(h, top_percent)}"
        )
        for index, h in enumerate(horizons)
        for top_percent in TOP_PERCENTS
    ]
    return quantiles_df.groupBy("trade_date").agg(*cutoff_exprs)


def with_labels(
    returns_df: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    bars: DataFrame | None = None,
) -> DataFrame:
    """Add the targets: 1 where the forward return is strictly above its date's cutoff, else 0.

    ``bars`` holds the cutoffs, one row per date. If omitted, they are computed from ``returns_df``,
    which should then be materialized.
    """
    cutoffs_df = compute_label_cutoffs(returns_df, horizons) if bars is None else bars
    target_exprs = [
        expr(f"IF({forward_return_name(horizon)} > bar_{target}, 1, 0) AS {target}")
        for horizon in horizons
        for target in (
            target_name(horizon, top_percent) for top_percent in TOP_PERCENTS
        )
    ]
    joined_df = returns_df.join(broadcast(cutoffs_df), "trade_date", "left")
    return joined_df.select(*returns_df.columns, *target_exprs)


def compute_exact_thresholds(
    returns_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the count, median and 90th percentile of forward returns per date and horizon."""
    quantiles_df = daily_quantiles(
        returns_df, [forward_return_name(h) for h in horizons], [50, 90]
    )
    return quantiles_df.select(
        "trade_date",
        label_at_index("measure", horizons).alias("horizon"),
        col("n_values").alias("n_returns"),
        col("quantile_50").alias("median_return"),
        col("quantile_90").alias("q90_return"),
    )


def compute_approx_thresholds(
    returns_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Approximate ``compute_exact_thresholds`` in a single pass, within 0.1% of the true rank."""
    return (
        unpivot(returns_df, ["trade_date"], map(forward_return_name, horizons))
        .groupBy("trade_date", "measure")
        .agg(
            count("*").alias("n_returns"),
            percentile_approx("value", [0.5, 0.9], SKETCH_ACCURACY).alias("estimates"),
        )
        .select(
            "trade_date",
            label_at_index("measure", horizons).alias("horizon"),
            "n_returns",
            get("estimates", 0).alias("median_return"),
            get("estimates", 1).alias("q90_return"),
        )
    )
