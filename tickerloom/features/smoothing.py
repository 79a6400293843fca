"""Exponential moving averages (EMA) and MACD.

An EMA is recursive, so it cannot be expressed as a window frame. Rows are sorted by ticker and date
and streamed through ``mapInArrow``, with many tickers per batch. Spark loses track of the
partitioning afterwards, so apply this step after any windows and joins by ticker.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.columns import KEY_COLUMNS
from tickerloom.operators.series import ticker_window


class MacdSpans(NamedTuple):
    """Spans of the fast and slow price EMAs and of the signal line, the EMA of their difference."""

    fast: int
    slow: int
    signal: int


EMA_SPANS = (10, 20, 50)
STANDARD_MACD = MacdSpans(fast=12, slow=26, signal=9)
MACD_COLUMNS = ("macd_line", "macd_signal", "macd_hist")
# The EMA state needed to resume the standard indicators incrementally.
EMA_STATE_COLUMNS = (
    *(f"ema{span}" for span in (*EMA_SPANS, *STANDARD_MACD[:2])),
    "macd_signal",
)


def with_smoothed_prices(
    prices_df: DataFrame,
    spans: Sequence[int] = EMA_SPANS,
    macd: MacdSpans | None = STANDARD_MACD,
) -> DataFrame:
    """Add ``ema<span>`` of ``adj_close`` for each span, and the MACD with its fast and slow EMAs.

    Each EMA starts at the ticker's first price. It is carried forward over missing prices, while
    its weight relative to the next price keeps decaying. EMA values already present in the input
    are preserved and seed the following rows.
    """
    spans = list(dict.fromkeys([*spans, *((macd.fast, macd.slow) if macd else ())]))
    names = [*(f"ema{span}" for span in spans), *(MACD_COLUMNS if macd else ())]
    indicator_fields = [StructField(name, DoubleType()) for name in names]
    smooth_fn = partial(_smooth_batches, names=names, spans=spans, macd=macd)
    # The window co-locates each ticker's rows, and shuffles only if not yet partitioned by ticker.
    numbered_df = prices_df.withColumn(
        "_row_number", row_number().over(ticker_window())
    )
    sorted_df = numbered_df.sortWithinPartitions(*KEY_COLUMNS)
    return sorted_df.mapInArrow(
        smooth_fn, StructType([*prices_df.drop(*names).schema, *indicator_fields])
    )


def _smooth_batches(
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    spans: list[int],
    macd: MacdSpans | None,
) -> Iterator[pa.RecordBatch]:
    """Append indicators to each batch, buffering the last ticker's rows as it may span batches."""
    buffered_batches = []
    for batch in batches:
        seed_columns = [name for name in names if name in batch.schema.names]
        input_batch = batch.select(["_row_number", "adj_close", *seed_columns])
        table = pa.Table.from_batches([*buffered_batches, input_batch])
        series_starts = np.arange(1, len(table) + 1) - table["_row_number"].to_numpy()
        batch = batch.drop_columns(["_row_number", *seed_columns])
        for name, values in zip(
            names, _compute_indicators(table, series_starts, spans, macd)
        ):
            batch_values = values[-len(batch) :]
            batch = batch.append_column(
                name, pa.array(batch_values, mask=~np.isfinite(batch_values))
            )
        buffered_batches = table.slice(series_starts[-1]).to_batches()
        yield batch


def _compute_indicators(
    table: pa.Table, series_starts: np.ndarray, spans: list[int], macd: MacdSpans | None
) -> list[np.ndarray]:
    def get_column_or_nan(name: str) -> np.ndarray | float:
        return table[name].to_numpy() if name in table.column_names else np.nan

    prices = get_column_or_nan("adj_close")
    emas = {
        span: _compute_ema(prices, series_starts, span, get_column_or_nan(f"ema{span}"))
        for span in spans
    }
    if not macd:
        return list(emas.values())
    macd_line = emas[macd.fast] - emas[macd.slow]
    signal = _compute_ema(
        macd_line, series_starts, macd.signal, get_column_or_nan("macd_signal")
    )
    return [*emas.values(), macd_line, signal, macd_line - signal]


def _compute_ema(
    values: np.ndarray, series_starts: np.ndarray, span: int, seeds: np.ndarray | float
) -> np.ndarray:
    """Compute the EMA of concatenated series, given each row's start index in ``series_starts``.

    Each EMA value is the row's weighted input plus ``decay`` times the previous EMA value. A prefix
    scan solves this recurrence by doubling the stride on each pass, so about a dozen vectorized
    passes cover all series at once.
    """
    alpha = 2 / (span + 1)
    row_idx = np.arange(len(values))
    is_valid = np.isfinite(values)
    last_valid_idx = np.maximum.accumulate(np.where(is_valid, row_idx, -1))
    prev_valid_idx = np.r_[-1, last_valid_idx[:-1]]
    has_started = last_valid_idx >= series_starts
    prev_weight = np.where(
        prev_valid_idx >= series_starts, (1 - alpha) ** (row_idx - prev_valid_idx), 0.0
    )
    decay = np.where(is_valid, prev_weight / (prev_weight + alpha), has_started)
    ema = (1 - decay) * np.where(is_valid, values, 0.0)
    decay = decay * np.isnan(seeds)
    ema = np.where(np.isnan(seeds), ema, seeds)
    stride = 1
    while decay.any():
        ema[stride:] += decay[stride:] * ema[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return np.where(has_started, ema, np.nan)
