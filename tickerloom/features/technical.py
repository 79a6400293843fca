"""Technical indicators computed from each ticker's prices and volumes.

Every function takes one row per ticker and date and adds columns. When chained, they share a single
shuffle by ticker. Returns use forward-filled prices, so a missing price gives a zero daily return.
Moving averages and RSI use unfilled prices, so they are null for any window with a missing price.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, stddev_samp, when

from tickerloom.functions.numeric import finite_or_null, relative_change, safe_divide
from tickerloom.operators.rolling import with_rolling_stddevs, with_rolling_means
from tickerloom.operators.series import (
    ticker_window,
    last_non_null,
    full_history_window,
)


def with_trailing_returns(
    prices_df: DataFrame, lengths: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Add ``ret_<n>d``, the return over the last ``n`` rows."""
    return with_returns(prices_df, {f"ret_{length}d": -length for length in lengths})


def with_returns(prices_df: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    """Add one return column per named row offset: forward if positive, trailing if negative."""
    shifted_prices = {
        name: lead("_known", offset).over(ticker_window())
        for name, offset in offsets.items()
    }
    return_exprs = {
        name: (
            relative_change(name, "_known")
            if offset > 0
            else relative_change("_known", name)
        )
        for name, offset in offsets.items()
    }
    filled_df = prices_df.withColumn("_known", last_non_null("adj_close"))
    return (
        filled_df.withColumns(shifted_prices).withColumns(return_exprs).drop("_known")
    )


def with_volatility(
    prices_df: DataFrame, lengths: Sequence[int] = (20, 60)
) -> DataFrame:
    """Add ``vol_<n>d``, the sample standard deviation of the last ``n`` values of ``ret_1d``."""
    return with_rolling_stddevs(prices_df, "ret_1d", {f"vol_{n}d": n for n in lengths})


def with_moving_averages(
    prices_df: DataFrame, lengths: Sequence[int] = (10, 50)
) -> DataFrame:
    """Add ``ma<n>``, the mean of the last ``n`` prices, and the ratio ``price_vs_ma<n>``."""
    averages_df = with_rolling_means(
        prices_df, {f"ma{n}": ("adj_close", n) for n in lengths}
    )
    return averages_df.withColumns(
        {f"price_vs_ma{n}": safe_divide("adj_close", f"ma{n}") for n in lengths}
    )


def with_relative_strength(prices_df: DataFrame, length: int = 14) -> DataFrame:
    """Add ``rsi_<length>``, gains as a percentage of the last ``length`` absolute price changes.

    Changes are equally weighted. The result is null if the price is constant over the window.
    """
    price_change = col("adj_close") - col("_previous")
    change_exprs = {
        "_rise": when(price_change < 0, 0.0).otherwise(price_change),
        "_size": F.abs(price_change),
    }
    changes_df = prices_df.withColumn(
        "_previous", lag("adj_close").over(ticker_window())
    ).withColumns(change_exprs)
    mean_specs = {"_rises": ("_rise", length), "_sizes": ("_size", length)}
    return (
        with_rolling_means(changes_df, mean_specs)
        .withColumn(f"rsi_{length}", 100 * safe_divide("_rises", "_sizes"))
        .drop("_previous", *change_exprs, *mean_specs)
    )


def with_volume_zscore(
    prices_df: DataFrame, frame: WindowSpec | None = None
) -> DataFrame:
    """Add ``volume_z``, the volume's z-score over ``frame``, using the sample standard deviation.

    The default frame is the ticker's full history, including future rows.
    """
    frame = frame or full_history_window()
    moments = {
        "_mean": avg("volume").over(frame),
        "_std": stddev_samp("volume").over(frame),
    }
    zscore = safe_divide(col("volume") - col("_mean"), finite_or_null("_std"))
    return prices_df.withColumns(moments).withColumn("volume_z", zscore).drop(*moments)
