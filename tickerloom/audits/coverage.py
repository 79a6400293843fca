"""What the pipeline loses on the way: dated figures, index members and whole rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    last,
    least,
    lit,
    when,
    year,
    zeroifnull,
)

from tickerloom.columns import HORIZONS, SECTOR_FEATURES
from tickerloom.features.dataset import DATASET_COLUMNS, WARM_UP_ROWS
from tickerloom.operators.series import expanding_window
from tickerloom.operators.shape import alias_columns, record
from tickerloom.panel.membership import with_membership

SNAPSHOT_DEPENDENT_FEATURES = (
    *SECTOR_FEATURES,
    "div_yield",
    "earnings_yield",
    "book_to_price",
    "sales_to_price",
    "eps_growth_proxy",
)


def compare_exact_and_asof_joins(
    asof_panel: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Per year and attribute: how the value from an exact-date join compares with the as-of one.

    An exact-date join sees a figure only on rows where it is known that very day, so its filled
    result follows from the as-of panel without a second join.
    """
    same_day = col("known_on") == col("trade_date")
    comparisons = [
        record(
            attribute_name=lit(name),
            asof=name,
            exact=last(when(same_day, col(name)), ignorenulls=True).over(
                expanding_window()
            ),
        )
        for name in attributes
    ]
    asof, exact = col("asof"), col("exact")
    counts = {
        "n_rows": count("*"),
        "n_unknown": count_if(asof.isNull()),
        "n_lost": count_if(asof.isNotNull() & exact.isNull()),
        "n_same": count_if(asof == exact),
        "n_outdated": count_if(asof != exact),
    }
    return (
        asof_panel.withColumn("comparisons", array(*comparisons))
        .select(year("trade_date").alias("trade_year"), inline("comparisons"))
        .groupBy("trade_year", "attribute_name")
        .agg(*alias_columns(counts))
    )


def compute_member_coverage(
    priced: DataFrame, changes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Per priced date: members without prices or a snapshot, usable members, and outsiders.

    ``priced`` holds each ticker and date once; ``changes`` are the membership changes.
    """
    member = col("is_member")
    listed = col("in_snapshot")
    daily = (
        _with_snapshot_flag(with_membership(priced, changes), companies)
        .groupBy("trade_date")
        .agg(
            count_if(member & ~listed).alias("n_without_snapshot"),
            count_if(member & listed).alias("n_usable"),
            count_if(~member).alias("n_outsiders"),
        )
    )
    net = changes.groupBy("trade_date").agg(
        F.sum(when(member, 1).otherwise(-1)).alias("net")
    )
    # Both sides are down to one row per calendar day, so one window over all of them is small.
    n_members = F.sum(zeroifnull("net")).over(Window.orderBy("trade_date"))
    unpriced = col("n_members") - col("n_without_snapshot") - col("n_usable")
    return (
        daily.join(net, "trade_date", "full")
        .withColumn("n_members", n_members)
        .filter(col("n_usable").isNotNull())
        .select(
            "trade_date", "n_members", unpriced.alias("n_unpriced"), *daily.columns[1:]
        )
    )


def compute_attrition(candidates: DataFrame, companies: DataFrame) -> DataFrame:
    """Per ticker: the rows that reach the training table, and the first reason for each other.

    The first and last rows of a ticker never get there, and a bad snapshot spoils all its rows,
    so the reasons follow from three aggregates.
    """
    per_ticker = candidates.groupBy("ticker").agg(
        count("*").alias("n_rows"),
        call_function("count", *DATASET_COLUMNS).alias("n_kept"),
        (call_function("count", *SNAPSHOT_DEPENDENT_FEATURES) > 0).alias(
            "sound_snapshot"
        ),
    )
    listed = when(col("in_snapshot"), col("n_rows")).otherwise(0)
    warm_up = least(listed, lit(WARM_UP_ROWS))
    no_future = least(listed - warm_up, lit(max(HORIZONS)))
    rest = listed - warm_up - no_future - col("n_kept")
    reasons = {
        "n_no_snapshot": col("n_rows") - listed,
        "n_warm_up": warm_up,
        "n_no_future": no_future,
        "n_bad_snapshot": when(col("sound_snapshot"), 0).otherwise(rest),
        "n_other": when(col("sound_snapshot"), rest).otherwise(0),
    }
    flagged = _with_snapshot_flag(per_ticker, companies)
    return flagged.select("ticker", "n_rows", "n_kept", *alias_columns(reasons))


def _with_snapshot_flag(rows: DataFrame, companies: DataFrame) -> DataFrame:
    listed = companies.select("ticker", lit(True).alias("in_snapshot"))
    return rows.join(listed, "ticker", "left").fillna({"in_snapshot": False})
