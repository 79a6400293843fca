"""Join helpers: suffixed, null-safe, salted, broadcast and as-of joins."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tickerloom.columns import KEY_COLUMNS
from tickerloom.storage import materialize, get_size_bytes

LEFT_SUFFIX = "_x"
RIGHT_SUFFIX = "_y"
SALTS_PER_PARTITION = 4
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 4 << 20


def left_join_suffixed(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, adding ``_x`` and ``_y`` suffixes to non-key columns present on both sides."""
    overlapping = set(left.columns).intersection(right.columns).difference(keys)
    left = left.withColumnsRenamed({name: name + LEFT_SUFFIX for name in overlapping})
    right = right.withColumnsRenamed(
        {name: name + RIGHT_SUFFIX for name in overlapping}
    )
    return left.join(right, list(keys), "left")


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to its group's row in ``summary``, using null-safe key equality."""
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    spread: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's row in ``summary``, salting hot keys to avoid skew.

    ``summary`` must have one row per group, with the group size in ``n_rows``, and is materialized
    here. Groups larger than a fraction of the average partition are salted by hashing the
    ``spread`` columns. Only a few groups per shuffle partition can be that large, so they are
    embedded in the plan as literals.
    """
    summary = materialize(summary)
    n_salts = _salts_per_group(summary, keys)
    salted = rows.withColumn("_salt", pmod(F.hash(*spread), n_salts))
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_stored_summary(
    rows: DataFrame,
    summary: DataFrame,
    path: str,
    keys: Sequence[str],
    spread: Sequence[str],
) -> DataFrame:
    """Broadcast join ``summary`` if its files at ``path`` are small, else use ``join_salted``."""
    if get_size_bytes(rows.sparkSession, path) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(summary), list(keys))
    return join_salted(rows, summary, keys, spread)


def broadcast_if_small(keys: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count a materialized table of fixed-width keys and add a broadcast hint if within ``limit``."""
    return broadcast(keys) if keys.count() <= limit else keys


def asof_join(rows: DataFrame, facts: DataFrame, fact_date_col: str) -> DataFrame:
    """Join each row to its ticker's latest fact on or before the row's date.

    The fact's date is returned in ``fact_date_col``. Both inputs must have one row per ticker and
    date. They are unioned and the facts are forward-filled, which takes one shuffle and avoids
    pairing each row with all earlier facts.
    """
    value_cols = [name for name in facts.columns if name not in KEY_COLUMNS]
    fact_structs = facts.select(
        *KEY_COLUMNS,
        struct(col("trade_date").alias(fact_date_col), *value_cols).alias("_fact"),
    )
    facts_first_window = (
        Window.partitionBy("ticker")
        .orderBy("trade_date", col("_fact").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(fact_structs, allowMissingColumns=True)
        .withColumn("_latest", last("_fact", ignorenulls=True).over(facts_first_window))
        .filter(col("_fact").isNull())
        .select(*rows.columns, "_latest.*")
    )


def _salts_per_group(summary: DataFrame, keys: Sequence[str]) -> Column:
    """Return each group's salt count, rounded up to a power of two to need only a few set lookups.

    Fewer than ``SALTS_PER_PARTITION`` groups per shuffle partition can exceed the target rows per
    salt, which bounds the data collected to the driver.
    """
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    n_partitions = int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = summary.agg(F.sum("n_rows")).first()[0] or 1
    rows_per_salt = math.ceil(total_rows / (SALTS_PER_PARTITION * n_partitions))
    hot_keys = summary.filter(col("n_rows") > rows_per_salt).selectExpr(
        f"ceil(log2(n_rows / {rows_per_salt}))", key_hash_sql
    )
    hashes_by_power = defaultdict(list)
    for power, key_hash in sorted(hot_keys.collect()):
        hashes_by_power[power].append(f"{key_hash}L")
    salt_counts = [
        when(expr(f"{key_hash_sql} IN ({', '.join(hashes)})"), 2**power)
        for power, hashes in hashes_by_power.items()
    ]
    return coalesce(*salt_counts, lit(1))
