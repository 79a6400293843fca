"""Jobs that clean and join the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from tickerloom.columns import ACCOUNTING_COLUMNS, KEY_COLUMNS, STUDY_PERIOD
from tickerloom.market import TableMarket
from tickerloom.panel.assembly import join_attributes_asof
from tickerloom.panel.corrections import CorrectedPriceTable
from tickerloom.sources.tables import read_table
from tickerloom.storage import scratch_path


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last price line per ticker and date in the study period."""
    return TableMarket(spark, data_dir).prices()


def load_pit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each company's forward-filled attributes, with one row per statement date."""
    return TableMarket(spark, data_dir).attributes()


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first snapshot row per symbol, with monetary strings parsed as numbers."""
    return TableMarket(spark, data_dir).companies()


def pit_asof_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join prices to point-in-time attributes, and add the attributes' age in days."""
    market = TableMarket(spark, data_dir)
    attribute_columns = [*ACCOUNTING_COLUMNS, "remark"]
    panel = join_attributes_asof(
        market.quotes("adj_close", period=STUDY_PERIOD),
        market.attributes().select(*KEY_COLUMNS, *attribute_columns),
    )
    age_days = datediff("trade_date", "known_on").alias("age_days")
    return panel.select(
        *KEY_COLUMNS, "adj_close", "known_on", age_days, *attribute_columns
    )


def upsert_price_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving corrections into the persisted price table and return that table."""
    table = CorrectedPriceTable(spark, work_dir or scratch_path(spark, "corrections"))
    table.start_from(load_prices(spark, data_dir))
    table.merge(read_table(spark, data_dir, "price_corrections"))
    return table.prices.read()
