"""Streaming jobs that maintain the price table, latest indicators, and next-day labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickerloom.columns import FEATURE_PERIOD, KEY_COLUMNS, STUDY_PERIOD, outcome_names
from tickerloom.features import technical
from tickerloom.features.label_store import LabelStore
from tickerloom.features.smoothing import (
    EMA_STATE_COLUMNS,
    MACD_COLUMNS,
    with_smoothed_prices,
)
from tickerloom.operators.dedup import keep_last
from tickerloom.panel.cleaning import filter_to_period, nullify_non_finite_quotes
from tickerloom.sources.upsert_table import UpsertTable
from tickerloom.storage import materialize
from tickerloom.streaming.base import StreamJob
from tickerloom.streaming.history import PriceHistory

INDICATORS = ("ret_1d", "vol_20d", "ema10", "ema20", "ema50", "rsi_14", *MACD_COLUMNS)
VOLATILITY_ROWS = 20


class PriceIngest(StreamJob):
    """Upsert the latest price record per ticker and date, counting versions in ``n_versions``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._prices = UpsertTable(
            spark, f"{folder}/prices", KEY_COLUMNS, self._collapse
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        prices = filter_to_period(batch, STUDY_PERIOD).withColumn("n_versions", lit(1))
        self._prices.upsert(nullify_non_finite_quotes(self._collapse(prices)), batch_id)

    def result(self) -> DataFrame:
        return self._prices.read()

    @staticmethod
    def _collapse(prices: DataFrame) -> DataFrame:
        return keep_last(prices, KEY_COLUMNS, "line_no", n_versions=F.sum("n_versions"))


class LatestIndicators(StreamJob):
    """Track each ticker's technical indicators as of its latest trade date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._history = PriceHistory(
            spark, folder, FEATURE_PERIOD, tail_rows=VOLATILITY_ROWS
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        daily_indicators = (
            self._history.add(
                batch.select(*KEY_COLUMNS, "line_no", "adj_close"), batch_id
            )
            .transform(technical.with_trailing_returns, lengths=[1])
            .transform(technical.with_volatility, lengths=[VOLATILITY_ROWS])
            .transform(technical.with_relative_strength)
            .transform(with_smoothed_prices)
        )
        state_columns = sorted({"adj_close", *INDICATORS, *EMA_STATE_COLUMNS})
        self._history.remember(daily_indicators, state_columns, batch_id)

    def result(self) -> DataFrame:
        return self._history.latest().select(
            *KEY_COLUMNS, "n_days", "adj_close", *INDICATORS
        )


class NextDayLabels(StreamJob):
    """Compute next-day labels when the next price arrives, and update them if prices change."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._history = PriceHistory(spark, folder, FEATURE_PERIOD, tail_rows=1)
        self._labels = LabelStore(spark, f"{folder}/labels", horizons=[1])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        closes = self._history.add(
            batch.select(*KEY_COLUMNS, "line_no", "adj_close"), batch_id
        )
        materialized_closes = materialize(closes)
        self._labels.refresh(materialized_closes, batch_id)
        self._history.remember(materialized_closes, ["adj_close"], batch_id)

    def result(self) -> DataFrame:
        return (
            self._labels.table.read()
            .select(*KEY_COLUMNS, "label_date", *outcome_names(1))
            .dropna()
        )
