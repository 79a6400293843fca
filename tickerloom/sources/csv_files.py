"""Read the three raw inputs directly from CSV files, preserving file order as ``line_no``.

Order matters because a later price line supersedes an earlier one. Files are still read in parallel
splits; per-split line counts convert offsets within a split into global line numbers.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    trim,
    try_element_at,
)

from tickerloom.columns import KEY_COLUMNS
from tickerloom.functions.text import parse_decimal
from tickerloom.operators.ordering import number_rows_from_slices
from tickerloom.sources.pit_file import DEFAULT_SCHEMA, parse_pit_lines
from tickerloom.sources.price_files import REQUIRED_HEADERS, PriceFileBatch
from tickerloom.storage import materialize

# Snapshot headers whose column name is not simply the header in snake case.
SNAPSHOT_HEADERS = {
    "Price/Earnings": "pe",
    "Dividend Yield": "div_yield",
    "Earnings/Share": "eps",
    "52 Week Low": "low_52w",
    "52 Week High": "high_52w",
    "Price/Sales": "ps",
    "Price/Book": "pb",
}
# Common placeholders for a missing number, in lowercase.
NULL_MARKERS = ("n/a", "#n/a", "na", "nan", "null", "none")
MAX_EXTRA_COLUMNS = 1_000


def normalize_header(header: str) -> str:
    """Map a CSV header to its column name, defaulting to snake case."""
    header = header.strip()
    snake_case = re.sub(r"\W+", "_", header.lower()).strip("_")
    return (REQUIRED_HEADERS | SNAPSHOT_HEADERS).get(header, snake_case)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_text``, ``file_id`` (the file path) and ``line_no``.

    Line numbers start at 1 and continue across files in name order.
    """
    return _with_line_numbers(
        spark.read.text(path).withColumnRenamed("value", "line_text")
    )


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read price files into typed rows, keeping any extra columns as strings.

    Raises ``ValueError`` if a file has a missing column or a malformed line, or if there are more
    than ``MAX_EXTRA_COLUMNS`` extra columns. Conflicting column names are prefixed with ``extra_``.
    """
    batch = PriceFileBatch(read_lines(spark, path))
    report = materialize(batch.validate())
    invalid_file = (
        report.filter(~col("status").isin("ok", "empty")).orderBy("file_id").first()
    )
    if invalid_file:
        raise ValueError(f"unusable price file: {invalid_file.asDict()}")
    headers = sorted(
        row.header for row in batch.extra_headers().take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(headers) > MAX_EXTRA_COLUMNS:
        raise ValueError(f"{path} has more than {MAX_EXTRA_COLUMNS} extra columns")
    df = batch.typed_rows(report)
    candidates_by_column = defaultdict(list)
    for header in headers:
        name = normalize_header(header)
        name = f"extra_{name}" if name in ("", *df.columns) else name
        candidates_by_column[name].append(try_element_at("extras", lit(header)))
    extras = {
        name: coalesce(*candidates) for name, candidates in candidates_by_column.items()
    }
    return df.withColumns(extras).drop("file_id", "extras")


def read_pit(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read point-in-time files into typed rows, taking column names from the first header.

    ``column_types`` declares columns as ``double``, ``date`` or ``string``. To avoid data loss, any
    other unknown column is inferred as numeric only if every value is a number or a null marker.
    """
    lines = read_lines(spark, path)
    header = lines.agg(min_by("line_text", "line_no")).first()[0] or ""
    names = [normalize_header(field) for field in next(csv.reader([header]))]
    if not set(KEY_COLUMNS) <= set(names) or len(set(names)) < len(names):
        raise ValueError(
            f"{path} needs a header of distinct names with Date and Ticker: {header}"
        )
    names = [name or f"unnamed_{index}" for index, name in enumerate(names)]
    known_types = {**DEFAULT_SCHEMA, **(column_types or {})}
    schema = {name: known_types.get(name, "string") for name in names}
    unknown_columns = [name for name in names if name not in known_types]
    if unknown_columns:
        has_value = {
            name: ~lower(trim(name)).isin(*NULL_MARKERS) for name in unknown_columns
        }
        numeric_checks = [
            count(parse_decimal(name)) == count_if(has_value[name])
            for name in has_value
        ]
        numeric_flags = parse_pit_lines(lines, schema).agg(*numeric_checks).first()
        schema |= {
            name: "double"
            for name, is_numeric in zip(unknown_columns, numeric_flags)
            if is_numeric
        }
    return parse_pit_lines(lines, schema)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the company snapshot as string columns. Quoted fields may span multiple lines."""
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    renamed_df = raw_df.withColumnsRenamed(
        {name: normalize_header(name) for name in raw_df.columns}
    )
    return _with_line_numbers(renamed_df).drop("file_id")


def _with_line_numbers(scan_df: DataFrame) -> DataFrame:
    with_metadata_df = scan_df.select(
        "*",
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
    )
    # Materialize, because a rescan may split the files differently if the executor count changes.
    numbered_df = number_rows_from_slices(
        materialize(with_metadata_df), ["file_id", "_split"], "_serial"
    )
    return numbered_df.withColumnRenamed("position", "line_no").drop("_split", "n_rows")
