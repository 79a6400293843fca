"""Parse the point-in-time CSV file, which lists company attributes by the date they became known."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, get

from tickerloom.columns import ACCOUNTING_COLUMNS, KEY_COLUMNS
from tickerloom.functions.text import (
    split_csv_fields,
    parse_date,
    parse_decimal,
    unquote,
)
from tickerloom.operators.shape import evaluate_once, alias_columns

# Default column names and types, in file order.
DEFAULT_SCHEMA = {
    "trade_date": "date",
    "ticker": "string",
    **dict.fromkeys(("close_price", "volume", *ACCOUNTING_COLUMNS), "double"),
    "remark": "string",
    "feed": "string",
}

_PARSERS_BY_TYPE = {
    "date": parse_date,
    "double": parse_decimal,
    "string": lambda text: text,
}


def parse_pit_lines(
    lines: DataFrame, schema: Mapping[str, str] = DEFAULT_SCHEMA
) -> DataFrame:
    """Parse ``line_text`` into typed columns, keeping ``line_no``.

    Empty lines, repeated headers and lines with invalid quoting or too many fields are skipped.
    Short lines are padded with nulls, and unparseable numbers and dates become null.
    """
    fields = col("fields")
    raw_columns = {
        name: unquote(get(fields, index)) for index, name in enumerate(schema)
    }
    is_header = raw_columns["trade_date"].eqNullSafe("Date")
    raw_df = (
        lines.filter(col("line_text") != "")
        .select("line_no", evaluate_once(split_csv_fields("line_text")).alias("fields"))
        .filter((array_size(fields) <= len(schema)) & ~is_header)
        .select("line_no", *alias_columns(raw_columns))
    )
    column_order = dict.fromkeys([*KEY_COLUMNS, *schema])
    typed_columns = {
        name: _PARSERS_BY_TYPE[schema[name]](name) for name in column_order
    }
    return raw_df.select("line_no", *alias_columns(typed_columns))
