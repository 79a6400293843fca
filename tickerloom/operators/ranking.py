"""Exact, tie-aware ranks and cumulative counts for groups of any size.

A running sum over an entire group would run in a single task. This module instead computes it
within each value band and adds an offset from the totals of the lower bands. The input is scanned
three times (cut points, band totals, rows), so pass a materialized table rather than a long plan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from tickerloom.functions.numeric import as_column
from tickerloom.operators.bands import is_single_value_band, with_balanced_bands
from tickerloom.operators.shape import alias_columns, unpivot
from tickerloom.storage import TASK_ROWS, choose_partition_count

TIE_SALT_BUCKETS = 256


def aggregate_by_value(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    counts: Mapping[str, Column],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate to one row per group and distinct finite ``value``.

    ``counts`` are additive aggregates. Each also produces ``<name>_below``, the sum over the
    group's lower values, and ``<name>_total``. ``extra_aggs`` are not accumulated.
    """
    banded = with_balanced_bands(rows, value)
    band_keys = [*by, "band"]
    value_aggs = banded.groupBy(*band_keys, value).agg(
        *alias_columns({**counts, **(extra_aggs or {})})
    )
    offsets = _band_offsets(
        banded.groupBy(*band_keys).agg(*alias_columns(counts)), by, list(counts)
    )
    running_window = (
        Window.partitionBy(*band_keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_band = {
        f"{name}_below": F.sum(name).over(running_window) - col(name) for name in counts
    }
    overall = {
        f"{name}_below": col(f"{name}_below") + col(f"{name}_before") for name in counts
    }
    return (
        value_aggs.withColumns(within_band)
        .join(offsets, band_keys)
        .withColumns(overall)
        .drop(
            "band",
            *(
                f"{name}_{suffix}"
                for name in counts
                for suffix in ("before", "in_band")
            ),
        )
    )


def mean_ranks(
    rows: DataFrame,
    identity: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank each measure in ascending order within its group, from 1, giving ties their mean rank.

    Returns ``by``, ``identity`` and one column per measure, for rows with at least one non-null
    measure. Nulls are not ranked. ``weight`` names an optional frequency weight column.

    Group sizes are checked first. If every group fits in a task, the rows are shuffled once for
    all measures.
    """
    weighted = rows.withColumn("weight", col(weight) if weight else lit(1))
    if by:
        max_group_size, n_rows = (
            rows.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
        )
        if n_rows and max_group_size <= TASK_ROWS:
            return _rank_small_groups(weighted, identity, measures, by, n_rows)
    unpivoted = unpivot(weighted, [*by, identity, "weight"], measures.values())
    # Rows tied at a cut point derive their rank from the band total, so they can be salted.
    salt = pmod(xxhash64(identity), lit(TIE_SALT_BUCKETS))
    banded = with_balanced_bands(unpivoted, "value").withColumn(
        "lane", when(is_single_value_band(), salt).otherwise(0)
    )
    group_keys = [*by, "measure"]
    partition_keys = [*group_keys, "band", "lane"]
    totals = banded.groupBy(*partition_keys).agg(F.sum("weight").alias("weight"))

    running_window = Window.partitionBy(*partition_keys).orderBy("value")
    tie_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    tie_midpoint = (
        F.sum("weight").over(running_window) - F.sum("weight").over(tie_window) / 2
    )
    midpoint = when(is_single_value_band(), col("weight_in_band") / 2).otherwise(
        col("middle")
    )
    rank = col("weight_before") + midpoint + 0.5
    return (
        banded.withColumn("middle", tie_midpoint)
        .join(_band_offsets(totals, group_keys, ["weight"]), partition_keys)
        .groupBy(*by, identity)
        .agg(
            *(
                F.max(when(col("measure") == index, rank)).alias(name)
                for index, name in enumerate(measures)
            )
        )
    )


def _rank_small_groups(
    rows: DataFrame,
    identity: str,
    measures: Mapping[str, Column],
    by: Sequence[str],
    n_rows: int,
) -> DataFrame:
    values = {
        name: as_column(measure).cast("double") for name, measure in measures.items()
    }
    ranked = (
        rows.select(*by, identity, "weight", *alias_columns(values))
        .filter(coalesce(*measures).isNotNull())
        .filter(" AND ".join(f"`{name}` IS NOT NULL" for name in by))
        .repartition(choose_partition_count(rows.sparkSession, n_rows), *by)
    )
    for name in measures:
        running_window = Window.partitionBy(*by).orderBy(asc_nulls_last(name))
        tie_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
        rank = (
            F.sum("weight").over(running_window)
            - F.sum("weight").over(tie_window) / 2
            + 0.5
        )
        ranked = ranked.withColumn(name, when(col(name).isNotNull(), rank))
    return ranked.groupBy(*by, identity).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def _band_offsets(
    totals: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Replace each count with its sums over the group's lower bands, current band and all bands."""
    band_window = Window.partitionBy(*by).orderBy("band")
    frames = {
        "before": band_window.rangeBetween(Window.unboundedPreceding, -1),
        "in_band": band_window.rangeBetween(Window.currentRow, Window.currentRow),
        "total": band_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    sums = {
        f"{name}_{suffix}": coalesce(F.sum(name).over(frame), lit(0))
        for name in count_cols
        for suffix, frame in frames.items()
    }
    return totals.withColumns(sums).drop(*count_cols)
