"""Streaming aggregations for monitoring data quality and model performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, trunc, when

from tickerloom.columns import KEY_COLUMNS, STUDY_PERIOD
from tickerloom.evaluation.confusion import CELLS, accuracy_of_cells, cell_counts
from tickerloom.evaluation.scored import MODEL_KEY, get_labelled_rows
from tickerloom.functions.dates import utc_date
from tickerloom.operators.shape import alias_columns
from tickerloom.sources.upsert_table import UpsertTable
from tickerloom.streaming.base import StreamJob

MODEL_WEEK_KEY = (*MODEL_KEY, "week_start")
UNKNOWN_SECTOR = "(unknown)"


class ScoreMonitor(StreamJob):
    """Track confusion matrix counts and accuracy per model and week (Monday to Sunday)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self._counts = UpsertTable(
            spark, f"{folder}/counts", MODEL_WEEK_KEY, self._add_up
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        labelled = get_labelled_rows(batch).withColumn(
            "week_start", trunc("trade_date", "week")
        )
        self._counts.upsert(cell_counts(labelled, MODEL_WEEK_KEY), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read().withColumn("accuracy", accuracy_of_cells())

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        sums = {name: F.sum(name) for name in CELLS.values()}
        return counts.groupBy(*MODEL_WEEK_KEY).agg(*alias_columns(sums))


class CorrectionMonitor(StreamJob):
    """Track price correction counts and the affected date range per UTC receipt date and sector.

    Delivery is at-least-once, so correction IDs are stored for deduplication and each batch
    recomputes the counts for the receipt dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str, companies: DataFrame) -> None:
        super().__init__(folder)
        self._sectors = companies.select("ticker", "sector")
        self._seen = UpsertTable(
            spark, f"{folder}/seen", ["received_on", "correction_id"]
        )
        self._counts = UpsertTable(spark, f"{folder}/counts", ["received_on", "sector"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        corrections = batch.select(
            utc_date("received_at").alias("received_on"), "correction_id", *KEY_COLUMNS
        )
        receipt_dates = self._seen.upsert(corrections.distinct(), batch_id).select(
            "received_on"
        )
        self._counts.upsert(self._count(self._seen.lookup(receipt_dates)), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _count(self, corrections: DataFrame) -> DataFrame:
        valid_date = when(
            isnotnull("ticker") & STUDY_PERIOD.covers(), col("trade_date")
        )
        ticker_aggs = {
            "n_all": count("*"),
            "n_usable": count(valid_date),
            "oldest": F.min(valid_date),
            "newest": F.max(valid_date),
        }
        sector_aggs = {
            "n_corrections": F.sum("n_all"),
            "n_ignored": F.sum("n_all") - F.sum("n_usable"),
            "n_tickers": count_if(col("n_usable") > 0),
            "oldest_date": F.min("oldest"),
            "newest_date": F.max("newest"),
        }
        return (
            corrections.groupBy("received_on", "ticker")
            .agg(*alias_columns(ticker_aggs))
            .join(self._sectors, "ticker", "left")
            .fillna({"sector": UNKNOWN_SECTOR})
            .groupBy("received_on", "sector")
            .agg(*alias_columns(sector_aggs))
        )
