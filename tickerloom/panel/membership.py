"""Point-in-time index membership by ticker and date.

Membership intervals are converted to dated change events. Overlapping and duplicate intervals then
count once, and no interval has to be exploded into days or range-joined to a ticker's rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, lit

from tickerloom.columns import KEY_COLUMNS, Period
from tickerloom.operators.joins import asof_join
from tickerloom.operators.series import expanding_window
from tickerloom.operators.shape import record


def compute_membership_changes(intervals: DataFrame, period: Period) -> DataFrame:
    """Return the dates in the period on which a ticker enters (``is_member``) or leaves the index.

    Each interval includes ``added_on`` and excludes ``removed_on``; a null bound is open-ended.
    """
    start = greatest("added_on", lit(period.first))
    end = least("removed_on", lit(period.last + timedelta(days=1)))
    events = array(
        record(trade_date=start, step=lit(1)), record(trade_date=end, step=lit(-1))
    )
    is_member = col("open_spells") > 0
    was_member = col("open_spells") > col("step")
    return (
        intervals.filter(col("ticker").isNotNull() & (start < end))
        .select("ticker", inline(events))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("step").alias("step"))
        .withColumn("open_spells", F.sum("step").over(expanding_window()))
        .filter(is_member != was_member)
        .select(*KEY_COLUMNS, is_member.alias("is_member"))
    )


def with_membership(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add an ``is_member`` column. ``df`` must be unique by ticker and date."""
    return asof_join(df, changes, "since").drop("since").fillna({"is_member": False})
