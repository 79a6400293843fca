"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated.
2. Each set is indexed under every (coordinate, value) of its signature. A pair is a candidate if it
   collides in at least ``min_collisions`` posting lists. Such a pair must collide outside a set's
   ``min_collisions - 1`` longest lists, so only the prefix of shortest lists is merged, and the
   long lists caused by boilerplate are skipped.
3. For the sets in a prefix list, collisions in all other lists are counted by probing the
   signatures, pruning a pair as soon as it has too many mismatches. This yields candidate clusters.
   A list too long for one task is kept as one cluster; its collisions are counted in the next step.
4. Only clustered documents are re-shingled, and their candidates are verified on the full sets.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    max_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickerloom.llm.distinct_sets import DistinctShingleSets
from tickerloom.llm.linking import BLOCK_WEIGHT, cluster_candidates, connect_matches
from tickerloom.llm.shingles import SHINGLE_WORDS, splitmix64_mix
from tickerloom.operators.joins import broadcast_if_small, join_salted
from tickerloom.storage import materialize, scratch_path, scratch_scope, write_table

PROBE_STRIDE = 48
SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class MinHash:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    The false negative probability is at most ``miss_chance`` for a pair exactly at the threshold,
    and far lower for more similar pairs. There are no false positives.
    """

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    coordinates: int = 96
    miss_chance: float = 1e-6
    block_weight: int = BLOCK_WEIGHT

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_chance``, from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a (sets, coordinates) matrix of the minimum hash under each permutation."""
        multipliers = (
            splitmix64_mix(np.arange(1, self.coordinates + 1, dtype=np.uint64))[:, None]
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_CHUNK):
                permuted = multipliers * shingles[start : start + SHINGLES_PER_CHUNK]
                np.minimum(row, permuted.min(axis=1), out=row)
        return min_hashes

    def sketch(self, shingle_sets: Sequence[np.ndarray]) -> list[pa.Array]:
        """Return the posting list keys and the byte signature of each set."""
        signatures = self.signatures(shingle_sets)
        keys = (signatures << 16).view(np.int64) | np.arange(self.coordinates)
        offsets = np.arange(len(shingle_sets) + 1) * self.coordinates
        return [
            pa.ListArray.from_arrays(offsets, keys.ravel()),
            pa.array(_to_byte_signatures(signatures)),
        ]

    def colliding(self, payloads: Sequence[bytes]) -> Callable:
        """Build a matcher over byte signatures that requires ``min_collisions`` collisions."""
        byte_signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            -1, self.coordinates
        )

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            mismatch_budget = np.full(
                len(candidates), self.coordinates - self.min_collisions
            )
            for start in range(0, self.coordinates, PROBE_STRIDE):
                chunk = byte_signatures[:, start : start + PROBE_STRIDE]
                mismatch_budget -= (chunk[candidates] != chunk[query]).sum(axis=1)
                candidates = candidates[mismatch_budget >= 0]
                mismatch_budget = mismatch_budget[mismatch_budget >= 0]
            return candidates

        return find_matches

    def similar(self, payloads: Sequence[bytes]) -> Callable:
        """Build a matcher over full sets that checks collisions, then exact Jaccard similarity."""
        shingle_sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
        filter_by_collisions = self.colliding(
            _to_byte_signatures(self.signatures(shingle_sets))
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(shingle_ids, sizes.cumsum()[:-1])

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = filter_by_collisions(query, candidates)
            if not len(candidates):
                return candidates
            in_query = np.zeros(len(distinct_shingles), bool)
            in_query[encoded_sets[query]] = True
            overlaps = np.array(
                [
                    np.count_nonzero(in_query[encoded_sets[candidate]])
                    for candidate in candidates
                ]
            )
            return candidates[
                100 * overlaps
                >= self.percent * (sizes[query] + sizes[candidates] - overlaps)
            ]

        return find_matches


def find_near_duplicate_groups(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns a materialised table with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for
    each ``doc_id``. The component ID is the smallest ``doc_id`` in the component, and that document
    is the one kept. Texts are compared in full, regardless of length; a text that is null or has no
    words matches nothing. When ``n_rows`` rows share an ID, the one with the highest text hash
    represents it. Rows with a null ID are excluded, empty input returns no rows, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    output_path = scratch_path(spark, "groups")
    with scratch_scope(spark):
        schema = "lists array<long>, payload binary"
        shingle_sets = DistinctShingleSets(
            documents, settings.shingle_words, settings.sketch, schema
        )
        clusters = cluster_candidates(
            materialize(
                _build_prefix_postings(shingle_sets.sketches, settings.min_collisions)
            ),
            shingle_sets.sketches.select("node", "payload"),
            settings.colliding,
            settings.block_weight,
        )
        members = shingle_sets.members(clusters)
        roots = connect_matches(
            members,
            shingle_sets.payloads(members),
            settings.similar,
            settings.block_weight,
            settings.percent,
        )
        return write_table(shingle_sets.components(roots), output_path)


def drop_near_duplicates(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    Rows with a null ID cannot be grouped and are always kept.
    """
    groups = find_near_duplicate_groups(documents, settings)

    def filter_documents(condition: str, join_type: str) -> DataFrame:
        ids = broadcast_if_small(groups.filter(condition).select("doc_id"))
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], join_type)

    representative_row = max_by(struct("*"), xxhash64("text")).alias("row")
    deduplicated_by_id = (
        filter_documents("kept AND n_rows > 1", "left_semi")
        .groupBy("doc_id")
        .agg(representative_row)
    )
    return filter_documents("NOT kept OR n_rows > 1", "left_anti").union(
        deduplicated_by_id.select("row.*")
    )


def _to_byte_signatures(signatures: np.ndarray) -> list[bytes]:
    """Reduce each coordinate to one byte. This can add spurious collisions but never loses one."""
    return [row.tobytes() for row in (signatures >> 16).astype(np.uint8)]


def _build_prefix_postings(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Index each set under its shortest posting lists.

    Singleton lists count as the shortest, but are omitted because they yield no candidate pairs.
    """
    postings = sketches.select("node", explode("lists").alias("group_id"))
    shared_lists = (
        postings.groupBy("group_id")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    prefix_sql = f"slice(lists.group_id, 1, size(lists) - {min_collisions - 1})"
    return (
        join_salted(postings, shared_lists, ["group_id"], spread=["node"])
        .groupBy("node")
        .agg(sort_array(collect_list(struct("n_rows", "group_id"))).alias("lists"))
        .filter(size("lists") >= min_collisions)
        .selectExpr(f"explode_outer({prefix_sql}) AS group_id", "node", "1 AS weight")
    )
