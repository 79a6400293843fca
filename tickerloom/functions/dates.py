"""Calendar expressions that do not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    last_day,
    month,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def calendar_parts(date_col: str = "trade_date") -> dict[str, Column]:
    """Return the weekday (Monday is 0), month, and calendar month-end and quarter-end flags."""
    is_month_end = col(date_col) == last_day(date_col)
    return {
        "day_of_week": weekday(date_col),
        "month": month(date_col),
        "is_month_end": is_month_end.cast("int"),
        "is_quarter_end": (is_month_end & month(date_col).isin(3, 6, 9, 12)).cast(
            "int"
        ),
    }


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
