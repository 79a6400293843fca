"""Exact cross-sectional quantiles per date, for any number of rows.

Spark's exact ``percentile`` holds an entire group in memory. This module instead uses a histogram
over value bands to find the bands containing the target positions, and sorts only the distinct
values in those bands.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tickerloom.operators.bands import with_balanced_bands
from tickerloom.operators.shape import unpivot


def daily_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute quantiles of each column's non-null, finite values for each date.

    Returns ``trade_date``, ``measure`` (the column's index) and ``n_values``. For each percentile
    ``p``, ``quantile_<p>`` is interpolated linearly at position ``p / 100 * (n_values - 1)``,
    between the sorted values ``lower_<p>`` and ``upper_<p>``. The input is scanned three times, so
    pass a materialized table.
    """
    group_keys = ["trade_date", "measure"]
    band_keys = [*group_keys, "band"]
    positions = {
        f"{side}_{percentile}": f"((n_values - 1) * {percentile} + {rounding_offset}) div 100"
        for percentile in percentiles
        for side, rounding_offset in (("lower", 0), ("upper", 99))
    }
    predicates = {
        name: f"{pos} BETWEEN start AND start + count - 1"
        for name, pos in positions.items()
    }

    banded = with_balanced_bands(unpivot(df, ["trade_date"], columns), "value")
    band_window = Window.partitionBy(*group_keys).orderBy("band")
    target_bands = (
        banded.groupBy(*band_keys)
        .count()
        .withColumn("start", F.sum("count").over(band_window) - col("count"))
        .withColumn("n_values", F.sum("count").over(Window.partitionBy(*group_keys)))
        .filter(" OR ".join(predicates.values()))
        .drop("count")
    )

    # Safe to broadcast: there are at most two target bands per date, column and percentile.
    candidates = banded.join(broadcast(target_bands), band_keys)
    value_window = Window.partitionBy(*band_keys).orderBy("value")
    bounds = [
        expr(f"max(IF({predicate}, value, NULL)) AS {name}")
        for name, predicate in predicates.items()
    ]
    quantiles = [
        f"lower_{p} + (upper_{p} - lower_{p}) * ((n_values - 1) * {p} % 100 / 100) AS quantile_{p}"
        for p in percentiles
    ]
    return (
        candidates.groupBy(*band_keys, "n_values", "start", "value")
        .count()
        .withColumn(
            "start", col("start") + F.sum("count").over(value_window) - col("count")
        )
        .groupBy(*group_keys, "n_values")
        .agg(*bounds)
        .selectExpr("*", *quantiles)
    )
