"""Data quality checks and profiling for raw price data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    sort_array,
    when,
    xxhash64,
    year,
)

from tickerloom.columns import KEY_COLUMNS, STUDY_PERIOD, Period
from tickerloom.functions.numeric import finite_or_null
from tickerloom.operators.series import ticker_window
from tickerloom.operators.shape import alias_columns
from tickerloom.panel.cleaning import filter_to_period

# 2**14 registers keep the standard error of a distinct count under 1%.
HLL_LG_CONFIG_K = 14
MEDIAN_SKETCH_ACCURACY = 1_000


def compute_quality_by_ticker(
    raw_prices: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count dropped rows by reason, and the remaining invalid prices and missing days, per ticker.

    A day is missing if it lies between the ticker's first and last dates and only other tickers
    have a row for it.
    """
    # A ticker's null-date and out-of-range rows all fall into one group with a null date.
    daily_df = (
        raw_prices.filter(col("ticker").isNotNull())
        .groupBy("ticker", when(period.covers(), col("trade_date")).alias("day"))
        .agg(
            count("*").alias("lines"),
            count_if(col("trade_date").isNull()).alias("undated"),
            max_by(finite_or_null("adj_close"), "line_no").alias("price"),
        )
        .withColumnRenamed("day", "trade_date")
    )
    in_period = col("trade_date").isNotNull()
    aggregations = {
        "n_lines": F.sum("lines"),
        "n_undated": F.sum("undated"),
        "n_out_of_range": F.sum(
            when(in_period, 0).otherwise(col("lines") - col("undated"))
        ),
        "n_replaced": F.sum(when(in_period, col("lines") - 1).otherwise(0)),
        "n_kept": count_if(in_period),
        "n_missing_price": count_if(in_period & col("price").isNull()),
        "n_nonpositive_price": count_if(in_period & (col("price") <= 0)),
        "first_date": F.min("trade_date"),
        "last_date": F.max("trade_date"),
        "n_missing_days": F.sum("gap"),
        "longest_gap": F.max("gap"),
    }
    gap = col("market_day") - lag("market_day").over(ticker_window()) - 1
    return (
        daily_df.join(
            broadcast(_build_trading_calendar(raw_prices, period)), "trade_date", "left"
        )
        .withColumn("gap", coalesce(gap, lit(0)).cast("long"))
        .groupBy("ticker")
        .agg(*alias_columns(aggregations))
    )


def compute_yearly_profile(raw_prices: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct tickers, keys and median price per year."""
    price = finite_or_null("adj_close")
    aggregations = {
        "n_lines": count("*"),
        "n_prices": count(price),
        "n_tickers": _approx_count_distinct("ticker"),
        "n_keys": _approx_count_distinct(*KEY_COLUMNS),
        "median_price": percentile_approx(price, 0.5, MEDIAN_SKETCH_ACCURACY),
    }
    valid_df = raw_prices.dropna(subset=KEY_COLUMNS)
    return valid_df.groupBy(year("trade_date").alias("trade_year")).agg(
        *alias_columns(aggregations)
    )


def _build_trading_calendar(raw_prices: DataFrame, period: Period) -> DataFrame:
    """Number the distinct price dates in order, giving at most one row per day of the period."""
    dates = filter_to_period(raw_prices, period).select("trade_date").distinct()
    calendar = dates.agg(sort_array(collect_list("trade_date")).alias("dates"))
    return calendar.select(posexplode("dates").alias("market_day", "trade_date"))


def _approx_count_distinct(*columns: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), HLL_LG_CONFIG_K))
