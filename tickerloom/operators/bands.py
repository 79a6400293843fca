"""Bucket a numeric column into ordered bands so that order-dependent work can run in parallel.

Sorted cut points ``c0 < c1 < ...`` give band 0 below ``c0``, band 1 exactly at ``c0``, band 2
between ``c0`` and ``c1``, and so on. With quantiles as cut points, each even-numbered band holds a
small fraction of the rows, and each heavily skewed value gets its own odd-numbered band.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tickerloom.functions.numeric import double_array_sql
from tickerloom.operators.shape import evaluate_once

BANDS_PER_PARTITION = 4
PROBE_FRACTION = 0.1


def with_balanced_bands(df: DataFrame, value_col: str) -> DataFrame:
    """Add a ``band`` column, with several bands per shuffle partition. Values must be finite.

    Cut points are estimated in one pass over ``df``. They affect only load balance, never results.
    They are embedded in the plan as literals, so later passes and retries see the same bands.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bands = BANDS_PER_PARTITION * n_partitions
    probabilities = [step / n_bands for step in range(1, n_bands)]
    sample_df = df.select(value_col).sample(PROBE_FRACTION, seed=0)
    cuts = sorted(
        set(sample_df.approxQuantile(value_col, probabilities, 0.5 / n_bands))
    )
    return with_bands(df, value_col, double_array_sql(cuts), len(cuts))


def with_bands(
    df: DataFrame, value_col: str, cuts_sql: str, max_cuts: int
) -> DataFrame:
    """Add a ``band`` column, given SQL for a sorted array of at most ``max_cuts`` cut points.

    The binary search is unrolled into one projection per step to keep it in whole-stage codegen.
    """
    df = df.withColumn("band", lit(0))
    for power in reversed(range(max_cuts.bit_length())):
        step = 2**power
        step_sql = (
            f"IF({value_col} > get({cuts_sql}, band + {step - 1}), band + {step}, band)"
        )
        df = df.withColumn("band", expr(step_sql))
    band = expr(f"2 * band + int({value_col} <=> get({cuts_sql}, band))")
    return df.withColumn("band", evaluate_once(band))


def is_single_value_band() -> Column:
    """Return whether the row's band is exactly a cut point, meaning all of its rows are tied."""
    return col("band").bitwiseAND(1) == 1
