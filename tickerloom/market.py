"""Market data sources: the three raw inputs and the derived tables that most jobs use."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import FEATURE_PERIOD, KEY_COLUMNS, STUDY_PERIOD, Period
from tickerloom.features.dataset import build_ml_dataset
from tickerloom.panel.assembly import forward_fill_attributes, join_companies
from tickerloom.panel.cleaning import (
    build_attribute_history,
    parse_company_snapshot,
    repartition_lines,
    deduplicate_prices,
)
from tickerloom.sources import csv_files
from tickerloom.sources.pit_file import parse_pit_lines
from tickerloom.sources.tables import read_table
from tickerloom.storage import materialize


@dataclass(frozen=True)
class MarketDataSource(ABC):
    """Source of daily prices, point-in-time data and a company snapshot, each loaded lazily."""

    spark: SparkSession

    @abstractmethod
    def price_lines(self) -> DataFrame:
        """Return typed price rows, with ``line_no`` increasing in source order."""

    @abstractmethod
    def pit_rows(self) -> DataFrame:
        """Return typed point-in-time rows, with ``line_no`` increasing in source order."""

    @abstractmethod
    def snapshot(self) -> DataFrame:
        """Return the company snapshot as string columns, plus ``line_no``."""

    def prices(self, period: Period = STUDY_PERIOD) -> DataFrame:
        """Return the period's prices, deduplicated by ticker and date."""
        return deduplicate_prices(
            repartition_lines(self.price_lines(), period, KEY_COLUMNS), period
        )

    def quotes(self, *columns: str, period: Period = FEATURE_PERIOD) -> DataFrame:
        """Return the key columns and the given columns of ``prices``, partitioned by ticker."""
        lines = self.price_lines().select(*KEY_COLUMNS, "line_no", *columns)
        return deduplicate_prices(
            repartition_lines(lines, period, ["ticker"]), period
        ).drop("line_no")

    def attributes(self) -> DataFrame:
        """Return each company's forward-filled attribute history."""
        return build_attribute_history(self.pit_rows())

    def companies(self) -> DataFrame:
        """Return one cleaned snapshot row per ticker."""
        return parse_company_snapshot(self.snapshot())

    def feature_panel(self, period: Period = FEATURE_PERIOD) -> DataFrame:
        """Materialize the subset of the enriched panel needed for features as a scratch table."""
        filled = forward_fill_attributes(
            self.quotes("adj_close", "volume", period=STUDY_PERIOD)
        )
        return materialize(
            join_companies(filled.filter(period.covers()), self.companies())
        )

    def dataset(self) -> DataFrame:
        """Build the training dataset without writing out the intermediate pipeline stages."""
        return build_ml_dataset(self.feature_panel())


@dataclass(frozen=True)
class TableMarket(MarketDataSource):
    """Market data read from Parquet tables in a single directory."""

    data_dir: str

    def price_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "daily_prices")

    def pit_rows(self) -> DataFrame:
        return parse_pit_lines(read_table(self.spark, self.data_dir, "pit_file_lines"))

    def snapshot(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "company_snapshot")


@dataclass(frozen=True)
class CsvMarketSource(MarketDataSource):
    """Raw CSV downloads. Each path is a file, or a directory of files read in filename order."""

    prices_path: str
    pit_path: str
    snapshot_path: str

    def price_lines(self) -> DataFrame:
        return csv_files.read_prices(self.spark, self.prices_path)

    def pit_rows(self) -> DataFrame:
        return csv_files.read_pit(self.spark, self.pit_path)

    def snapshot(self) -> DataFrame:
        return csv_files.read_snapshot(self.spark, self.snapshot_path)
