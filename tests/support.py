"""Test helpers: a local SparkSession, DuckDB reference results and approximate table comparison."""

import os
from collections.abc import Sequence
from datetime import date, timedelta
from functools import cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.tables import COLUMN_TYPES, table_path
from tickerloom.statements import statement_files, parse_dependencies

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session() -> SparkSession:
    """Create a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "12g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def column(
    df: DataFrame, name: str, order: Sequence[str] = ("ticker", "trade_date")
) -> list:
    """Collect one column's values, sorted by the ``order`` columns."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[k] for k in order])
    ]


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def write_uncommitted(df: DataFrame, path: str) -> None:
    """Simulate an interrupted write: readable Parquet files without a ``_SUCCESS`` marker."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )


class SqlReferenceResults:
    """Run the library's SQL statements in DuckDB over one data directory and cache the results."""

    def __init__(self, data_dir: str) -> None:
        self._database = duckdb.connect()
        self._files = statement_files()
        self._ready = set()
        for name in COLUMN_TYPES:
            self._database.sql(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
            self._ready.add(name)

    def table(self, name: str) -> pa.Table:
        """Return a statement's result or a raw table as an Arrow table."""
        self._prepare(name)
        return self._database.table(name).to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        """Return a statement's result or a raw table as a pandas DataFrame."""
        return self.table(name).to_pandas()

    def _prepare(self, name: str) -> None:
        if name not in self._ready:
            sql = self._files[name].read_text()
            for dependency in parse_dependencies(sql):
                self._prepare(dependency)
            self._database.sql(f"CREATE TABLE {name} AS {sql}")
            self._ready.add(name)


get_sql_reference_results = cache(SqlReferenceResults)


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    approx_cols = [
        f.name
        for f in actual.schema
        if f.type == pa.float64() or pa.types.is_list(f.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in approx_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(pa.int64())
            expected_col = expected_col.cast(pa.int64())
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
