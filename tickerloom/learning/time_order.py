"""Number and slice rows in time order: by date, then by ticker."""

from bisect import bisect_right
from collections.abc import Collection
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from tickerloom.columns import TIME_ORDER_COLUMNS
from tickerloom.functions.numeric import double_array_sql
from tickerloom.operators.bands import with_bands
from tickerloom.operators.joins import join_summary
from tickerloom.operators.ordering import number_rows
from tickerloom.sources.dated_tables import before_date_sql
from tickerloom.storage import TASK_ROWS, materialize, choose_partition_count

QUICK_RUN_ROWS = 150_000


class TimeOrderIndex:
    """Locates row offsets in a materialized table's time order without a global sort.

    Per-date row counts, which are small enough to collect, identify the date containing an offset.
    Only that date's keys are then numbered.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        date_counts = sorted(rows.groupBy("trade_date").count().collect())
        self._dates = [row.trade_date for row in date_counts]
        *self._starts, self.n_rows = accumulate(
            (row["count"] for row in date_counts), initial=0
        )

    def first_rows(self, counts: Collection[int]) -> dict[int, str]:
        """Map each ``n`` in ``counts`` to a SQL predicate matching exactly the first ``n`` rows."""
        conditions = {n: "true" if n > 0 else "false" for n in counts}
        count_by_boundary = {}
        for n in counts:
            if 0 < n < self.n_rows:
                date_index = bisect_right(self._starts, n) - 1
                count_by_boundary[
                    self._dates[date_index], n - self._starts[date_index] + 1
                ] = n
        if count_by_boundary:
            dates, positions = zip(*count_by_boundary)
            keys_df = self._rows.select(*TIME_ORDER_COLUMNS).filter(
                col("trade_date").isin(*dates)
            )
            numbered_df = number_rows(keys_df, ["ticker"], by=["trade_date"])
            for row in numbered_df.filter(col("position").isin(*positions)).collect():
                if n := count_by_boundary.get((row.trade_date, row.position)):
                    conditions[n] = before_date_sql(
                        self._rows, row.trade_date, _ticker_less_than_sql(row.ticker)
                    )
        return conditions


def with_ordinal(rows: DataFrame) -> DataFrame:
    """Prepend a zero-based ``ordinal`` column numbering a materialized table in time order.

    If each date fits in one task, per-date row counts give the start offsets, so the rows are
    shuffled once and no sorted copy is written. Otherwise ``number_rows`` slices the larger dates.
    """
    # One row per date, so the size is bounded by the number of trading days.
    date_counts_df = materialize(rows.groupBy("trade_date").count())
    max_rows_per_date, n_rows = date_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    n_partitions = choose_partition_count(rows.sparkSession, n_rows or 0)
    if not n_rows or max_rows_per_date > TASK_ROWS:
        numbered_df = number_rows(rows, TIME_ORDER_COLUMNS, n_slices=n_partitions)
        return numbered_df.select((col("position") - 1).alias("ordinal"), *rows.columns)
    start_offset = F.sum("count").over(Window.orderBy("trade_date")) - col("count")
    offsets_df = broadcast(
        date_counts_df.select("trade_date", start_offset.alias("_start"))
    )
    index_in_date = (
        row_number().over(Window.partitionBy("_start").orderBy("ticker")) - 1
    )
    return (
        join_summary(rows, offsets_df, ["trade_date"])
        .repartitionByRange(n_partitions, "_start")
        .select((col("_start") + index_in_date).alias("ordinal"), *rows.columns)
    )


def with_coarse_ordinal(
    rows: DataFrame, numbered_df: DataFrame, boundaries: Collection[int]
) -> DataFrame | None:
    """Prepend an approximate ``ordinal`` on the same side of each boundary as the exact one.

    ``numbered_df`` is the materialized result of ``with_ordinal`` on the rows' keys. The boundaries
    split dates into ticker ranges, which are broadcast-joined to avoid shuffling or copying the
    wide rows. Returns None if a key is null or duplicated across a boundary, as its range would be
    ambiguous.
    """
    banded_df = with_bands(
        numbered_df, "ordinal", double_array_sql(sorted(boundaries)), len(boundaries)
    )
    # At most one row per date plus two per boundary, so this is small enough to collect.
    ranges_df = materialize(
        banded_df.groupBy("trade_date", "band")
        .agg(
            F.min("ordinal").alias("ordinal"),
            F.min("ticker").alias("_first"),
            F.max("ticker").alias("_last"),
            expr("every(trade_date IS NOT NULL AND ticker IS NOT NULL) AS _is_keyed"),
        )
        .selectExpr("ordinal", "trade_date AS _date", "_first", "_last", "_is_keyed")
    )
    ticker_ranges = sorted(ranges_df.collect())
    are_disjoint = all(
        (a._date, a._last) != (b._date, b._first) for a, b in pairwise(ticker_ranges)
    )
    if not (
        are_disjoint and all(ticker_range._is_keyed for ticker_range in ticker_ranges)
    ):
        return None
    join_condition = expr("trade_date = _date AND ticker BETWEEN _first AND _last")
    return rows.join(broadcast(ranges_df), join_condition).select("ordinal", rows["*"])


def get_latest_rows(rows: DataFrame, size: int = QUICK_RUN_ROWS) -> DataFrame:
    """Return the latest ``size`` rows of a materialized table. The cutoff may split a date."""
    index = TimeOrderIndex(rows)
    (before_cutoff_sql,) = index.first_rows([index.n_rows - size]).values()
    return rows.filter(f"NOT {before_cutoff_sql}")


def _ticker_less_than_sql(ticker: str) -> str:
    # Tickers can contain arbitrary characters, so use a hex literal to avoid SQL escaping.
    return f"ticker < string(X'{ticker.encode().hex()}')"
