"""Upsert late-arriving corrections into the price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tickerloom.columns import KEY_COLUMNS, QUOTE_COLUMNS, STUDY_PERIOD
from tickerloom.operators.dedup import keep_last
from tickerloom.panel.cleaning import filter_to_period, nullify_non_finite_quotes
from tickerloom.sources.upsert_table import UpsertTable

STORED_COLUMNS = (*KEY_COLUMNS, *QUOTE_COLUMNS, "feed", "correction_id", "received_at")


def latest_version(rows: DataFrame) -> DataFrame:
    """Keep the last-received row per ticker and date; any correction overrides the original row."""
    return keep_last(rows, KEY_COLUMNS, struct("received_at", "correction_id"))


class CorrectedPriceTable:
    """A persisted price table that corrections are upserted into.

    A correction replaces an entire row or inserts a new one. Precedence depends only on the
    corrections themselves, so merges are idempotent and batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.prices = UpsertTable(
            spark, f"{base_dir}/prices", KEY_COLUMNS, latest_version
        )
        self.set_aside = UpsertTable(spark, f"{base_dir}/set_aside", ["correction_id"])

    def start_from(self, prices: DataFrame) -> DataFrame:
        """Initialize the table with the uncorrected prices, unless already done, and return them."""
        null_correction_columns = {
            "correction_id": lit(None).cast("long"),
            "received_at": lit(None).cast("timestamp"),
        }
        return self.prices.upsert(
            prices.withColumns(null_correction_columns).select(*STORED_COLUMNS), 0
        )

    def merge(self, corrections: DataFrame) -> DataFrame:
        """Upsert and return the valid corrections; quarantine the rest with a ``reason``."""
        rejection_reason = (
            when(col("ticker").isNull(), "no_ticker")
            .when(col("trade_date").isNull(), "no_date")
            .when(~STUDY_PERIOD.covers(), "outside_period")
        )
        invalid_df = corrections.withColumn("reason", rejection_reason).filter(
            col("reason").isNotNull()
        )
        self.set_aside.upsert(invalid_df.dropDuplicates(["correction_id"]))
        valid_df = filter_to_period(corrections, STUDY_PERIOD).select(*STORED_COLUMNS)
        return self.prices.upsert(nullify_non_finite_quotes(latest_version(valid_df)))
