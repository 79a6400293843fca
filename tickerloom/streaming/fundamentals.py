"""Maintain each company's latest fundamentals from a stream of point-in-time CSV lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, when

from tickerloom.columns import KEY_COLUMNS
from tickerloom.operators.dedup import keep_last
from tickerloom.operators.shape import alias_columns
from tickerloom.panel.cleaning import deduplicate_statements
from tickerloom.sources.pit_file import parse_pit_lines
from tickerloom.sources.upsert_table import UpsertTable
from tickerloom.streaming.base import StreamJob


class LatestFundamentals(StreamJob):
    """Track the latest non-null value of every attribute for each ticker.

    The current version of every statement is retained, because a restatement that sets a field to
    null must fall back to an older value.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        keep_last_line = partial(keep_last, keys=KEY_COLUMNS, order="line_no")
        self._statements = UpsertTable(
            spark, f"{folder}/statements", KEY_COLUMNS, keep_last_line
        )
        self._figures = UpsertTable(spark, f"{folder}/figures", ["ticker"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        upserted = self._statements.upsert(
            deduplicate_statements(parse_pit_lines(batch)), batch_id
        )
        statements = self._statements.lookup(upserted.select("ticker")).drop("line_no")
        agg_exprs = {"known_on": F.max("trade_date"), "n_dates": count("*")} | {
            name: max_by(name, when(isnotnull(name), col("trade_date")))
            for name in statements.columns
            if name not in KEY_COLUMNS
        }
        self._figures.upsert(
            statements.groupBy("ticker").agg(*alias_columns(agg_exprs)), batch_id
        )

    def result(self) -> DataFrame:
        return self._figures.read()
