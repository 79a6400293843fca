"""Exact row numbers for groups of any size.

``row_number`` sends an entire group to one task. This module instead range-partitions the rows
into balanced slices, regardless of group sizes and ties. Each task numbers its own slice, and a
small offset table supplies the number of rows the group has in preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tickerloom.operators.joins import join_summary
from tickerloom.storage import materialize


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and the group size ``n_rows``.

    The sorted rows are materialized because range boundaries are sampled and would otherwise
    differ between the counting and numbering passes. Sampling recomputes the input's last stage,
    so materialize expensive inputs first. ``n_slices`` defaults to the session's partition count.
    """
    sort_key = [*by, *order]
    repartition_args = sort_key if n_slices is None else [n_slices, *sort_key]
    partitioned = (
        rows.repartitionByRange(*repartition_args)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    return number_rows_from_slices(
        materialize(partitioned), ["_slice"], "_serial", by
    ).drop("_slice")


def number_rows_from_slices(
    rows: DataFrame, slice_order: Sequence[str], serial_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``serial_col``, consecutive within each slice, with ``position`` and ``n_rows``."""
    slice_stats = rows.groupBy(*by, *slice_order).agg(
        count("*").alias("size"), F.max(serial_col).alias("last_serial")
    )
    group_window = Window.partitionBy(*by)
    last_position = F.sum("size").over(group_window.orderBy(*slice_order))
    offsets = slice_stats.select(
        *by,
        *slice_order,
        (last_position - col("last_serial")).alias("_shift"),
        F.sum("size").over(group_window).alias("n_rows"),
    )
    return (
        join_summary(rows, materialize(offsets), [*by, *slice_order])
        .withColumn("position", col(serial_col) + col("_shift"))
        .drop(serial_col, "_shift")
    )
