"""Validate and parse downloaded price CSV files.

Each file is parsed using its own header and is accepted or rejected as a whole. The input has one
row per line: ``file_id``, ``line_no`` and ``line_text``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    pmod,
    struct,
    transform,
    transform_values,
    trim,
    when,
    xxhash64,
)

from tickerloom.columns import KEY_COLUMNS, QUOTE_COLUMNS
from tickerloom.functions.numeric import integer_divide
from tickerloom.functions.text import (
    split_csv_fields,
    parse_date,
    parse_decimal,
    unquote,
)
from tickerloom.operators.shape import evaluate_once, alias_columns, record
from tickerloom.storage import materialize, write_table

# Headers required in every price file, mapped to their column names.
REQUIRED_HEADERS = {
    "Date": "trade_date",
    "Ticker": "ticker",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

LINES_PER_CHUNK = 256
MAX_PARTS_PER_FILE = 4096
PART_KEY = ["file_id", "part"]


class PriceFileBatch:
    """A batch of price files.

    Lines are joined to their header on a key salted with ``part`` to avoid skew. Chunks of
    consecutive lines are hashed into a bounded number of parts, so a small file has one part and
    a very large file is spread over thousands of tasks.
    """

    def __init__(self, lines: DataFrame) -> None:
        chunk_id = integer_divide(col("line_no"), LINES_PER_CHUNK)
        self._lines = lines.withColumn(
            "part", pmod(xxhash64(chunk_id), lit(MAX_PARTS_PER_FILE))
        )
        self._headers = materialize(_header_per_part(self._lines))

    def validate(self) -> DataFrame:
        """Report each file's status, missing columns, and counts of data and malformed lines.

        A line is malformed if it has invalid quoting or more fields than the header.
        """
        is_data = (col("line_no") > col("header_line")) & (col("line_text") != "")
        is_well_formed = array_size(split_csv_fields("line_text")) <= col("n_fields")
        malformed_line = when(
            is_data & ~is_well_formed.eqNullSafe(True), col("line_no")
        )
        status = (
            when(col("missing_columns") != "", "missing_columns")
            .when(col("n_malformed") > 0, "malformed")
            .when(col("n_lines") == 0, "empty")
            .otherwise("ok")
        )
        aggregates = {
            "n_lines": count_if(is_data),
            "n_malformed": count("malformed_line"),
            "first_malformed_line": F.min("malformed_line"),
        }
        return (
            self._lines.join(self._headers, PART_KEY)
            .withColumn("malformed_line", malformed_line)
            .groupBy("file_id", "missing_columns")
            .agg(*alias_columns(aggregates))
            .select("file_id", status.alias("status"), "missing_columns", *aggregates)
        )

    def typed_rows(self, report: DataFrame) -> DataFrame:
        """Parse the data lines of files with status ``ok`` in ``report``, the result of ``validate``.

        ``extras`` maps each of a file's extra column names to the line's string value.
        """
        valid_files = report.filter(col("status") == "ok").select("file_id")
        raw_columns = {
            column: unquote(get("fields", get("places", index)))
            for index, column in enumerate(REQUIRED_HEADERS.values())
        }
        numeric_columns = {name: parse_decimal(name) for name in QUOTE_COLUMNS}
        extras = transform_values(
            "extra_places", lambda _, position: unquote(get("fields", position))
        )
        # Evaluate each step once; otherwise a pushed-down filter on the key would re-split every line.
        passthrough_columns = ["file_id", "line_no", "fields", "extra_places"]
        return (
            self._lines.filter(col("line_text") != "")
            .join(self._headers.join(valid_files, "file_id", "left_semi"), PART_KEY)
            .filter(col("line_no") > col("header_line"))
            .withColumn("fields", evaluate_once(split_csv_fields("line_text")))
            .select(*passthrough_columns, inline(array(record(**raw_columns))))
            .withColumn("trade_date", evaluate_once(parse_date("trade_date")))
            .select(
                *passthrough_columns,
                *KEY_COLUMNS,
                inline(array(record(**numeric_columns))),
            )
            .select(
                "file_id",
                "line_no",
                *KEY_COLUMNS,
                *QUOTE_COLUMNS,
                extras.alias("extras"),
            )
        )

    def extra_headers(self) -> DataFrame:
        """Return the distinct non-required ``header`` names across all files."""
        return self._headers.select(
            explode(map_keys("extra_places")).alias("header")
        ).distinct()

    def accept(self, output_dir: str) -> DataFrame:
        """Write ``rejected_files`` with the rejection reasons, and return the valid files' rows."""
        report = materialize(self.validate())
        write_table(
            report.filter(col("status") != "ok"), f"{output_dir}/rejected_files"
        )
        return self.typed_rows(report)


def _header_per_part(lines: DataFrame) -> DataFrame:
    """Return the header's line number, field count and field positions for each part of a file."""
    first_lines = lines.groupBy(*PART_KEY).agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    names = transform(
        split_csv_fields("header.line_text"), lambda field: trim(unquote(field))
    )
    positions = [
        array_position("names", header).cast("int") - 1 for header in REQUIRED_HEADERS
    ]
    missing = [
        when(position < 0, header)
        for header, position in zip(REQUIRED_HEADERS, positions)
    ]
    extra_names = array_except(array_compact("names"), lit(["", *REQUIRED_HEADERS]))
    extra_positions = transform(
        extra_names, lambda name: array_position("names", name).cast("int") - 1
    )
    return (
        first_lines.withColumn(
            "header", F.min("first").over(Window.partitionBy("file_id"))
        )
        .withColumn("names", coalesce(names, array()))
        .select(
            *PART_KEY,
            col("header.line_no").alias("header_line"),
            array_size("names").alias("n_fields"),
            array(*positions).alias("places"),
            map_from_arrays(extra_names, extra_positions).alias("extra_places"),
            concat_ws(",", *missing).alias("missing_columns"),
        )
    )
