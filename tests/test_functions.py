"""Tests for column helpers against hand-computed values. Malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import array, array_size, expr, lit, transform

from tickerloom.functions import numeric, text
from tickerloom.functions.dates import calendar_parts, utc_date


@pytest.fixture
def check(spark):
    """Assert that ``expression`` maps each key of ``cases``, as column ``x``, to its value."""

    def assert_cases(dtype, expression, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"x {dtype}")
        assert [row[0] for row in df.select(expression).collect()] == list(
            cases.values()
        )

    return assert_cases


def test_parse_money(check):
    valid = {
        "$1,234.5": 1234.5,
        "$-1.50": -1.5,
        " .5 ": 0.5,
        "1E+3": 1000.0,
        "+2.": 2.0,
    }
    invalid = [
        "",
        "N/A",
        "nan",
        "Infinity",
        "1d",
        "1.2B",
        "(5)",
        "1e999",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    check("string", text.parse_money("x"), valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = ["2023-02-29", "2024-2-3", "2024", "2024-02-03 10:00", "0000-01-01", None]
    cases = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    check("string", text.parse_date("x"), cases)


def test_splits_and_unquotes_csv_fields(check):
    cases = {
        "a, b ,": ["a", " b ", None],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
        '"""",\\,"x\ny"': ['"', "\\", "x\ny"],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
    }
    check("string", transform(text.split_csv_fields("x"), text.unquote), cases)


def test_very_long_records_do_not_overflow_the_stack(check):
    cases = {
        '"' + 'ab""' * 200_000 + '",z': 2,
        '"a",' * 200_000: 200_001,
        '"' + "a," * 10**6: None,
    }
    check("string", array_size(text.split_csv_fields("x")), cases)


def test_non_finite_values_become_null(check):
    check(
        "double",
        numeric.finite_or_null("x"),
        {-1.5: -1.5, nan: None, inf: None, -inf: None, None: None},
    )
    check(
        "double",
        numeric.safe_divide(lit(1e300), "x"),
        {1e300: 1.0, 0.0: None, 1e-300: None},
    )


def test_top_count_uses_integer_arithmetic(check):
    cases = {1: 1, 100: 29, 10**16 + 100: 29 * 10**14 + 29}
    check("bigint", numeric.top_count("x", 29), cases)


def test_array_literals_preserve_full_precision(check):
    values = [0.1 + 0.2, -5e-324, 1.7976931348623157e308]
    check("int", expr(numeric.double_array_sql(values)), {0: values})
    check("int", expr(numeric.double_array_sql([])), {0: []})


def test_period_end_flags_use_calendar_days(check):
    cases = {
        date(2024, 3, 28): [3, 3, 0, 0],
        date(2024, 3, 31): [6, 3, 1, 1],
        date(2024, 2, 29): [3, 2, 1, 0],
    }
    check("date", array(*calendar_parts("x").values()), cases)


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        datetime(2025, 1, 11, 23, 59, 59, tzinfo=UTC): date(2025, 1, 11),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC): date(1969, 12, 31),
    }
    check("timestamp", utc_date("x"), cases)
