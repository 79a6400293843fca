"""Connect the members of groups that match each other, without listing the matching pairs.

A task sees a tile of one or two blocks of members and emits only a spanning forest. A group that is
larger than a block is dealt into blocks twice, independently, which joins a crowd of mutual matches
at a cost linear in its size. If it still has several components, exact bounds on the overlap tell
which further blocks each member has to meet, and it is sent to those alone.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, coalesce, count, lit, struct, xxhash64

from tickerloom.llm.components import EDGE_SCHEMA, connected_components
from tickerloom.llm.prefix_filter import needed_blocks
from tickerloom.operators.joins import join_salted
from tickerloom.storage import materialize

BLOCK_WEIGHT = 256
EDGES_PER_BATCH = 10_000
TILE_KEYS = ("group_id", "tile_row", "tile_column")

# Given a tile's payloads, makes the function that picks from ``others`` those that match ``one``.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def connect_matches(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int = BLOCK_WEIGHT,
    percent: int = 1,
) -> DataFrame:
    """The components, as ``node`` and ``root``, of the nodes that share a group and match.

    ``members`` is a stored table of ``group_id``, ``node`` and ``weight``; a node may be in many
    groups. ``payloads`` holds each ``node`` once, with its set of 64-bit hashes as ``payload``.
    Sets with a Jaccard similarity under ``percent`` are known not to match.
    """
    members = _deduplicate_groups(members, block_weight)
    dealt = members.selectExpr(
        "*", "explode(IF(n_blocks > 1, array(0, 1), array(0))) AS tile_row"
    )
    roots = connected_components(
        _link_tiles(_assign_singleton_blocks(dealt), payloads, matcher)
    )

    rooted = members.filter("n_blocks > 1").join(roots, "node", "left")
    rooted = materialize(rooted.withColumn("root", coalesce("root", "node")))
    divided = materialize(_find_largest_components(rooted))
    if divided.isEmpty():
        return roots
    blocked = join_salted(
        rooted.drop("n_rows"), divided, ["group_id"], spread=["node"]
    ).selectExpr(
        "group_id",
        "node",
        "root",
        "root = main AS inside",
        "pmod(hash(node), n_blocks) AS block",
    )
    # Storing the members measures them, so that few of them cause no shuffle of all payloads.
    tiles = needed_blocks(
        materialize(blocked).join(payloads, "node"), percent
    ).selectExpr(
        "*",
        "least(block, partner_block) AS tile_row",
        "greatest(block, partner_block) AS tile_column",
        "IF(block = partner_block, node, block) AS side",
    )
    return connected_components(
        roots.union(_link_tiles(materialize(tiles), payloads, matcher))
    )


def cluster_candidates(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """A cheap first sieve for any payloads: like ``connect_matches``, but never splits a crowd.

    A group that is larger than a block is taken as connected without comparing anything.
    """
    members = _deduplicate_groups(members, block_weight)
    tiles = _assign_singleton_blocks(
        members.filter("n_blocks = 1").withColumn("tile_row", lit(0))
    )
    stars = (
        members.filter("n_blocks > 1")
        .selectExpr("node", "first_member AS root")
        .distinct()
    )
    return connected_components(_link_tiles(tiles, payloads, matcher).union(stars))


def _deduplicate_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """The members of groups of two or more. Of groups with equal members one is enough."""
    groups = members.groupBy("group_id").agg(
        count("*").alias("n_rows"),
        ceil(F.sum("weight") / block_weight).alias("n_blocks"),
        F.min("node").alias("first_member"),
        bit_xor(xxhash64("node")).alias("membership"),
    )
    distinct = (
        groups.filter("n_rows > 1")
        .groupBy("n_rows", "n_blocks", "first_member", "membership")
        .agg(F.min("group_id").alias("group_id"))
        .drop("membership")
    )
    return materialize(join_salted(members, distinct, ["group_id"], spread=["node"]))


def _assign_singleton_blocks(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*",
        "pmod(xxhash64(group_id, tile_row, node), n_blocks) AS tile_column",
        "node AS root",
        "node AS side",
    )


def _find_largest_components(rooted: DataFrame) -> DataFrame:
    """For each group with several components, the root of the heaviest as ``main``."""
    return (
        rooted.groupBy("group_id", "n_rows", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group_id", "n_rows")
        .agg(
            F.max(struct("weight", "root")).alias("heaviest"),
            count("*").alias("n_parts"),
        )
        .filter("n_parts > 1")
        .selectExpr("group_id", "n_rows", "heaviest.root AS main")
    )


def _link_tiles(tiles: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    return (
        tiles.select(*TILE_KEYS, "node", "root", "side")
        .join(payloads, "node")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
        .select(*TILE_KEYS, "root", "side", "payload")
        .mapInArrow(partial(_link_batches, matcher=matcher), EDGE_SCHEMA)
    )


def _link_batches(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    tiles = (
        list(zip(*tile)) for _, tile in groupby(rows, lambda row: row[: len(TILE_KEYS)])
    )
    edges = (
        edge
        for tile in tiles
        for edge in _find_spanning_edges(*tile[len(TILE_KEYS) :], matcher)
    )
    while found := list(islice(edges, EDGES_PER_BATCH)):
        yield pa.record_batch(list(np.array(found).T), ["node", "root"])


def _find_spanning_edges(
    roots: Sequence[int],
    sides: Sequence[int],
    payloads: Sequence[bytes],
    matcher: Matcher,
) -> Iterator[tuple[int, int]]:
    """Compare members of different sides, skipping those that are connected already."""
    roots = np.array(roots)
    sides = np.array(sides)
    matches = matcher(payloads)
    for one in range(len(roots) - 1):
        others = one + np.flatnonzero(
            (roots[one:] != roots[one]) & (sides[one:] != sides[one])
        )
        if len(others):
            for joined in set(roots[matches(one, others)].tolist()):
                yield joined, roots[one]
                roots[roots == joined] = roots[one]
