"""Window helpers for per-ticker time series.

Inputs must have one row per ticker and date, so each window partition is bounded by the number of
dates. All of these windows in a plan share one shuffle and sort. Offsets count rows, not days.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import last


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def expanding_window() -> WindowSpec:
    """Return a window from the ticker's first row through the current row."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window() -> WindowSpec:
    """Return a window over all of the ticker's rows, including future ones."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def last_non_null(column: str) -> Column:
    """Return the column's latest non-null value as of the current row, with no lookback limit."""
    return last(column, ignorenulls=True).over(expanding_window())


def forward_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls with the ticker's most recent non-null value. Leading nulls are left unfilled."""
    return df.withColumns({name: last_non_null(name) for name in columns})
