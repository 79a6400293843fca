"""Tests for technical indicators and labels against hand-computed series."""

import numpy as np
import pytest

from tests.support import column, day
from tickerloom.features import labels, technical
from tickerloom.features.smoothing import with_smoothed_prices


@pytest.fixture
def series(spark):
    """Return a factory that builds a price DataFrame from closes per ticker, three days apart."""

    def build(**closes):
        rows = [
            (ticker, day(3 * i), None if close is None else float(close))
            for ticker, values in closes.items()
            for i, close in enumerate(values)
        ]
        return spark.createDataFrame(
            rows[::-1], "ticker string, trade_date date, adj_close double"
        )

    return build


def reference_ema(values, span):
    alpha = 2 / (span + 1)
    average = None
    weight = 1.0
    averages = []
    for value in values:
        weight *= 1 - alpha
        if value is not None:
            previous = value if average is None else average
            average = (weight * previous + alpha * value) / (weight + alpha)
            weight = 1.0
        averages.append(average)
    return averages


def test_missing_price_yields_zero_return(series):
    returns_df = technical.with_trailing_returns(
        series(A=[100, None, 110], B=[0, 5]), [1]
    )
    assert column(returns_df, "ret_1d") == pytest.approx([None, 0, 0.1, None, None])


def test_forward_returns_are_computed_per_ticker(series):
    returns_df = labels.with_forward_returns(series(A=[100, 110], B=[50, 40]), [1])
    assert column(returns_df, "ret_1d_ahead") == pytest.approx([0.1, None, -0.2, None])


def test_incomplete_rolling_windows_yield_null(series):
    prices_df = series(A=[1, 2, 3, None, 5])
    volatility_df = technical.with_volatility(
        prices_df.withColumnRenamed("adj_close", "ret_1d"), [3]
    )
    assert column(technical.with_moving_averages(prices_df, [3]), "ma3") == [
        None,
        None,
        2,
        None,
        None,
    ]
    assert column(volatility_df, "vol_3d") == [None, None, 1, None, None]


def test_volatility_is_unaffected_by_outlier_outside_window(series):
    returns_df = series(A=[1e9, *[0.1] * 60]).withColumnRenamed("adj_close", "ret_1d")
    *_, with_outlier, without_outlier = column(
        technical.with_volatility(returns_df), "vol_60d"
    )
    assert with_outlier == pytest.approx(np.std([1e9, *[0.1] * 59], ddof=1))
    assert without_outlier == 0


def test_overflow_yields_null(series):
    prices_df = series(A=[1e-300, 1.7e308, 1.7e308])
    assert column(technical.with_trailing_returns(prices_df, [1]), "ret_1d") == [
        None,
        None,
        0,
    ]
    assert column(technical.with_moving_averages(prices_df, [2]), "ma2") == [
        None,
        8.5e307,
        None,
    ]


def test_rsi_for_rising_falling_and_flat_prices(series):
    prices_df = series(A=range(15), B=range(15, 0, -1), C=[7] * 15)
    warm_up = [None] * 14
    expected = [*warm_up, 100, *warm_up, 0, *warm_up, None]
    assert column(technical.with_relative_strength(prices_df), "rsi_14") == expected


def test_ema_weight_decays_across_missing_prices(series):
    prices_df = series(A=[10, 20, 30], B=[None, 10, None, 40], C=[None])
    smoothed_df = with_smoothed_prices(prices_df, spans=[3], macd=None)
    assert column(smoothed_df, "ema3") == pytest.approx(
        [10, 15, 22.5, None, 10, 10, 30, None]
    )


def test_ema_state_carries_across_arrow_batches(spark, series):
    rng = np.random.default_rng(2)
    closes = {
        f"T{length:03d}": [
            None if rng.random() < 0.2 else rng.normal(50, 9) for _ in range(length)
        ]
        for length in (1, 6, 7, 8, 40, 300)
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        smoothed_df = with_smoothed_prices(series(**closes))
        averages = column(smoothed_df, "ema50")
        signals = column(smoothed_df, "macd_signal")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    expected_averages, expected_signals = [], []
    for values in closes.values():
        ema_pairs = zip(reference_ema(values, 12), reference_ema(values, 26))
        macd_line = [None if fast is None else fast - slow for fast, slow in ema_pairs]
        expected_averages += reference_ema(values, 50)
        expected_signals += reference_ema(macd_line, 9)
    assert averages == pytest.approx(expected_averages, abs=1e-10)
    assert signals == pytest.approx(expected_signals, abs=1e-10)


def test_positive_label_requires_return_strictly_above_threshold(spark):
    returns = [(f"T{n}", day(0), float(n)) for n in range(1, 6)]
    returns += [("T6", day(0), None), ("T7", day(1), None)]
    df = spark.createDataFrame(
        returns, "ticker string, trade_date date, ret_1d_ahead double"
    )
    labelled_df = labels.with_labels(df, [1])
    assert column(labelled_df, "target_1d_top50") == [0, 0, 0, 1, 1, 0, 0]
    assert column(labelled_df, "target_1d_top10") == [0, 0, 0, 0, 1, 0, 0]
