"""Arithmetic helpers that represent every missing or undefined value as null.

Spark orders NaN above every number and, in ANSI mode, fails on division by zero. These helpers
turn both cases into null, so comparisons and completeness checks need no special cases.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null on a null operand, a zero divisor or overflow."""
    return finite_or_null(try_divide(numerator, denominator))


def safe_divide_or_default(
    numerator: Column | str, denominator: Column | str, default: float
) -> Column:
    """Divide, returning ``default`` on a null operand or a zero divisor."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return the relative change from ``old`` to ``new``."""
    return safe_divide(new, old) - 1


def range_position(value: str, low: str, high: str) -> Column:
    """Min-max scale the value between ``low`` (0) and ``high`` (1), without clamping."""
    return safe_divide(col(value) - col(low), finite_or_null(col(high) - col(low)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even for counts beyond the precision of a double."""
    return call_function("div", dividend, lit(divisor))


def top_count(n_rows: Column | str, percent: Column | int) -> Column:
    """Return the row count of the top ``percent`` of ``n_rows``, rounded down but at least 1."""
    return greatest(lit(1), integer_divide(as_column(n_rows) * percent, 100))


def double_array_sql(values: Iterable[float]) -> str:
    """Build SQL for a constant array. One literal keeps planning fast for thousands of values."""
    serialized_values = " ".join(repr(float(value)) for value in values)
    return f"CAST(array_remove(split('{serialized_values}', ' '), '') AS ARRAY<DOUBLE>)"


def deterministic_uniform(seed: Column | int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived from a hash of the seed and key columns.

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    mantissa = shiftrightunsigned(xxhash64(lit(seed).cast("long"), *key_columns), 11)
    return mantissa / float(2**53)
