"""Strict parsers for CSV records and their numeric and date fields.

Spark's casts accept ``1d`` and ``nan`` as numbers, and its CSV reader detects malformed records
based on which columns a query selects. These parsers validate against the raw text only.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tickerloom.functions.numeric import as_column, finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
ISO_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_money(text: Column | str) -> Column:
    """Strip dollar signs and thousands separators, then apply ``parse_decimal``."""
    return parse_decimal(replace(replace(text, lit("$")), lit(",")))


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding spaces. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def split_csv_fields(line: Column | str) -> Column:
    """Split an RFC 4180 record into fields, keeping quotes. Return null if quoting is malformed."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(CSV_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_fields``. Return null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
