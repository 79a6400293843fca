"""Rolling means and standard deviations per ticker; null unless the window is full and null-free.

Spark recomputes a sliding frame from scratch for every row, so the cost grows with window length.
This module computes only a short block that way, then builds longer windows by combining the
current block with earlier blocks fetched by ``lag``. Unlike subtracting running sums, this loses
no precision after an outlier.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.functions.numeric import finite_or_null

TICKER_WINDOW_SQL = "PARTITION BY ticker ORDER BY trade_date"


def with_rolling_means(
    df: DataFrame, windows: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a rolling mean column for each ``name: (column, length)`` entry in ``windows``."""
    block_length = _choose_block_length([length for _, length in windows.values()])
    block_aggs = {
        f"_sum_{column}": _block_aggregate_sql("sum", column, block_length)
        for column, _ in windows.values()
    }
    means = {}
    for name, (column, length) in windows.items():
        sum_sql = " + ".join(
            _block_column_names(f"_sum_{column}", length, block_length)
        )
        means[name] = f"({sum_sql}) / {length}"
    return _combine_blocks(
        df,
        block_aggs,
        block_length,
        max(length for _, length in windows.values()),
        means,
    )


def with_rolling_stddevs(
    df: DataFrame, column: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Add a rolling sample standard deviation of ``column`` for each ``name: length`` entry."""
    block_length = _choose_block_length(lengths.values())
    block_aggs = {
        "_mean": _block_aggregate_sql("avg", column, block_length),
        "_var": _block_aggregate_sql("var_pop", column, block_length),
    }
    stddevs = {}
    for name, length in lengths.items():
        # Center block means on the latest one so that constant values give exactly 0.
        deltas = [
            f"({mean} - _mean)"
            for mean in _block_column_names("_mean", length, block_length)
        ]
        sum_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
        between_blocks = f"{sum_squares} - pow({' + '.join(deltas)}, 2) / {len(deltas)}"
        within_blocks = " + ".join(_block_column_names("_var", length, block_length))
        stddevs[name] = (
            f"sqrt(({between_blocks} + {within_blocks}) * {block_length} / {length - 1})"
        )
    return _combine_blocks(df, block_aggs, block_length, max(lengths.values()), stddevs)


def _choose_block_length(lengths: Collection[int]) -> int:
    """Return the common divisor of ``lengths`` that minimizes frame size plus number of lags."""
    gcd = math.gcd(*lengths)
    divisors = [size for size in range(1, gcd + 1) if gcd % size == 0]
    return min(divisors, key=lambda size: size + max(lengths) // size)


def _block_aggregate_sql(agg_name: str, column: str, block_length: int) -> str:
    frame = f"OVER ({TICKER_WINDOW_SQL} ROWS {block_length - 1} PRECEDING)"
    return f"IF(count({column}) {frame} = {block_length}, {agg_name}({column}) {frame}, NULL)"


def _block_column_names(statistic: str, length: int, block_length: int) -> list[str]:
    return [f"{statistic}_{offset}" for offset in range(0, length, block_length)]


def _combine_blocks(
    df: DataFrame,
    block_aggs: dict[str, str],
    block_length: int,
    max_length: int,
    output_exprs: dict[str, str],
) -> DataFrame:
    lagged = {
        f"{name}_{offset}": expr(
            f"lag({name}, {offset}) OVER ({TICKER_WINDOW_SQL})" if offset else name
        )
        for name in block_aggs
        for offset in range(0, max_length, block_length)
    }
    return (
        df.withColumns({name: expr(sql) for name, sql in block_aggs.items()})
        .withColumns(lagged)
        .withColumns(
            {name: finite_or_null(expr(sql)) for name, sql in output_exprs.items()}
        )
        .drop(*block_aggs, *lagged)
    )
