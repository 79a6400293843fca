"""Deduplicate by key, keeping one complete row per key.

These use aggregations rather than ``row_number`` windows: partial aggregation removes duplicates
before the shuffle, so even a key repeated a billion times causes no skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, preserving its null values.

    Rows with the same key and ``order`` must be exact duplicates. ``extra_aggs`` are aggregated
    over all rows of the key and replace columns of the same name.
    """
    return _aggregate_by_key(rows, keys, lambda name: max_by(name, order), extra_aggs)


def keep_first(rows: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, preserving its null values."""
    return _aggregate_by_key(rows, keys, lambda name: min_by(name, order), {})


def _aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[str], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    # Aggregate each column separately, not as a struct, so Spark can prune columns at the scan.
    aggregates = {
        name: agg_fn(name) for name in rows.columns if name not in keys
    } | extra_aggs
    return rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
