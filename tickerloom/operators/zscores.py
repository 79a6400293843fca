"""Z-scores computed within peer groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, when

from tickerloom.functions.numeric import finite_or_null, safe_divide
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.shape import alias_columns

MAX_BROADCAST_GROUPS = 200_000


def compute_group_moments(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``<measure>_mean`` and the sample standard deviation ``<measure>_std`` per group.

    Uses an aggregation rather than a window so that large groups benefit from map-side partial
    aggregation. The standard deviation is null unless the group has at least two distinct values.
    """
    moments = {}
    for name in measures:
        moments[f"{name}_mean"] = avg(name)
        moments[f"{name}_std"] = when(
            F.min(name) < F.max(name), finite_or_null(stddev_samp(name))
        )
    return df.groupBy(*group_by).agg(*alias_columns(moments))


def with_zscores(
    df: DataFrame,
    moments: DataFrame,
    group_by: Sequence[str],
    zscore_columns: Mapping[str, str],
) -> DataFrame:
    """Add a z-score column for each ``{output column: measure}`` entry in ``zscore_columns``.

    Rows with a null group key get null scores. ``moments`` should be materialized, because it is
    counted to decide whether to broadcast it, which avoids shuffling skewed groups. Above the
    broadcast limit, Spark's adaptive skew join splits those groups instead.
    """
    zscores = {
        name: safe_divide(col(measure) - col(f"{measure}_mean"), f"{measure}_std")
        for name, measure in zscore_columns.items()
    }
    moments = broadcast_if_small(moments, MAX_BROADCAST_GROUPS)
    return df.join(moments, list(group_by), "left").select(
        *df.columns, *alias_columns(zscores)
    )
