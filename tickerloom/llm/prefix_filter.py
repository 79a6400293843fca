"""Use prefix filtering to find the blocks each set must be compared with, pruning most block pairs.

Within a group, shingles are ordered by ascending frequency. The overlap of two sets is at most the
number of shingles either has from their first shared shingle onwards, which bounds the size of a
partner that can still meet the similarity threshold (Xiao et al. 2008). All bounds are exact, so no
match is lost. Texts that share a template but each have too much unique content are pruned without
any comparisons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from tickerloom.llm.texts import to_byte_buffer, with_computed_columns
from tickerloom.operators.joins import join_salted
from tickerloom.storage import materialize

MEMBER_COLUMNS = ("group_id", "node", "root", "block")
# Two sets that share one of these bit flags need not be compared: either both are in the group's
# main component, or both can only match a smaller set.
INSIDE, NEEDS_SMALLER = 1, 2
POSTINGS_PER_SALT = 512

_LENGTH_FILTER_SQL = "size <= greatest_reach AND least_size <= reach"


def needed_blocks(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Return ``MEMBER_COLUMNS`` once for each ``partner_block`` that may contain a matching set.

    ``members`` must also have each set's ``payload`` and an ``inside`` column indicating whether
    it belongs to the main component.
    """
    postings = materialize(_build_prefix_postings(members, threshold_percent))
    # Filter on whole-list bounds first, as their cost is independent of how many blocks a list spans.
    salted_postings, bounds = _salt_postings_and_bounds(postings, lit(0))
    key_conditions = [
        salted_postings[name] == bounds[f"partner_{name}"]
        for name in ("list_id", "salt")
    ]
    is_compatible = expr(f"flags & partner_flags = 0 AND {_LENGTH_FILTER_SQL}")
    candidate_postings = materialize(
        salted_postings.join(
            bounds, [*key_conditions, is_compatible], "left_semi"
        ).drop("salt")
    )

    salted_postings, bounds = _salt_postings_and_bounds(
        candidate_postings, col("block")
    )
    compatible_flags_sql = (
        f"explode(filter(sequence(0, {INSIDE | NEEDS_SMALLER}), it -> it & flags = 0))"
    )
    return (
        salted_postings.withColumnsRenamed(
            {name: f"partner_{name}" for name in ("list_id", "salt")}
        )
        .withColumn("partner_flags", expr(compatible_flags_sql))
        .join(bounds, ["partner_list_id", "partner_salt", "partner_flags"])
        .filter(_LENGTH_FILTER_SQL)
        .select(*MEMBER_COLUMNS, "partner_block")
        .distinct()
    )


def _build_prefix_postings(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Index each set under its prefix shingles, with the maximum partner size as ``reach``.

    A shingle found in only one component cannot link two components, so it is treated as rarest.
    """
    shingle_sets = materialize(
        with_computed_columns(
            members, _deserialize_shingle_sets, "shingles array<long>", "payload"
        ).drop("payload")
    )
    postings = shingle_sets.withColumn("shingle", explode("shingles")).selectExpr(
        "group_id", "node", "root", "xxhash64(group_id, shingle) AS list_id"
    )
    shared_lists = (
        postings.groupBy("list_id")
        .agg(
            count("*").alias("n_rows"),
            (F.min("root") != F.max("root")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    min_overlap_sql = f"({threshold_percent} * size + 99) div 100"
    prefix_sql = f"slice(lists, 1, greatest(0, size(lists) - {min_overlap_sql} + 1))"
    max_partner_size_sql = f"(size(lists) - at) * {100 + threshold_percent}L div {threshold_percent} - size"
    flags_sql = f"IF(inside, {INSIDE}, 0) | IF(reach < size, {NEEDS_SMALLER}, 0)"
    return (
        join_salted(postings.drop("root"), shared_lists, ["list_id"], spread=["node"])
        .groupBy("group_id", "node")
        .agg(sort_array(collect_list(struct("n_rows", "list_id"))).alias("lists"))
        .join(
            shingle_sets.withColumn("size", size("shingles").cast("long")),
            ["group_id", "node"],
        )
        .selectExpr("*", f"posexplode({prefix_sql}) AS (at, list)")
        .selectExpr(
            *MEMBER_COLUMNS,
            "inside",
            "list.*",
            "size",
            f"{max_partner_size_sql} AS reach",
        )
        .withColumn("flags", expr(flags_sql))
    )


def _salt_postings_and_bounds(
    postings: DataFrame, block: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the postings and their size bounds per list, flags and block, salted for a join."""
    n_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts_sql = f"least({n_partitions}, ceil(n_rows / {POSTINGS_PER_SALT}))"
    partner_keys = [col(name).alias(f"partner_{name}") for name in ("list_id", "flags")]
    bounds = (
        postings.groupBy(*partner_keys, block.alias("partner_block"), "n_rows")
        .agg(F.min("size").alias("least_size"), F.max("reach").alias("greatest_reach"))
        .withColumn("partner_salt", expr(f"explode(sequence(0L, {n_salts_sql} - 1))"))
        .drop("n_rows")
    )
    return (
        postings.withColumn("salt", expr(f"pmod(xxhash64(node), {n_salts_sql})")),
        bounds,
    )


def _deserialize_shingle_sets(payloads: pa.Array) -> list[pa.Array]:
    data, offsets = to_byte_buffer(payloads)
    return [pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))]
