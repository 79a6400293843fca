"""Jobs that parse raw CSV lines into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.panel.extras import build_panel_with_extras
from tickerloom.sources.pit_file import parse_pit_lines
from tickerloom.sources.price_files import PriceFileBatch
from tickerloom.sources.tables import read_table
from tickerloom.storage import scratch_path, write_table


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded price file is valid, with the reason if it is not."""
    return PriceFileBatch(read_table(spark, data_dir, "price_file_lines")).validate()


def read_price_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the rows of all valid price files to one typed table, and record the rejected files."""
    output_dir = work_dir or scratch_path(spark, "price-files")
    lines = PriceFileBatch(read_table(spark, data_dir, "price_file_lines")).accept(
        output_dir
    )
    return write_table(lines.drop("extras"), f"{output_dir}/prices")


def consolidate_price_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the valid price files into one persisted panel, preserving all extra columns."""
    output_dir = work_dir or scratch_path(spark, "price-files")
    lines = PriceFileBatch(read_table(spark, data_dir, "price_file_lines")).accept(
        output_dir
    )
    return write_table(build_panel_with_extras(lines), f"{output_dir}/panel")


def read_pit_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point-in-time file into typed rows, skipping malformed lines."""
    return parse_pit_lines(read_table(spark, data_dir, "pit_file_lines"))
