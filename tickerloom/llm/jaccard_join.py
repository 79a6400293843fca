"""An exact self-join of documents on the Jaccard similarity of their word n-gram sets.

Sets are compared only within tiles, each holding sets from one size band. Within a tile, every set
has a hashed bitmap. Each bit that differs between two bitmaps implies an n-gram found in only one
set, so a popcount gives an upper bound on the overlap (Sandes, Teodoro and Melo 2017). Only pairs
that pass this filter are verified by intersecting their sorted arrays.

Bands grow with the corpus, so they are split further with no loss of recall. The hash range is
divided into more partitions than the largest symmetric difference between matching sets in the
band. Matching sets are then identical in at least one hash partition (Arasu, Ganti and Kaushik
2006), so only sets connected by identical hash partitions need to share a tile.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, xxhash64

from tickerloom.llm.components import connected_components
from tickerloom.llm.distinct_sets import DistinctShingleSets
from tickerloom.llm.linking import BLOCK_WEIGHT, connect_matches
from tickerloom.llm.shingles import splitmix64_mix
from tickerloom.storage import materialize, scratch_path, scratch_scope, write_table

BITS_PER_SHINGLE = 4
# Hash partitions beyond those needed for exactness, so a set can skip its least selective ones.
EXTRA_PARTITIONS = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents match if their Jaccard similarity is at least ``percent``."""

    percent: int = 90
    shingle_words: int = 3
    block_weight: int = BLOCK_WEIGHT

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def bands(self, size: int) -> range:
        """Return the size bands of a set and its larger matches. Sizes double every two bands."""
        max_match_size = 100 * size // self.percent
        return range((size**2).bit_length(), (max_match_size**2).bit_length() + 1)

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def part_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Hash enough of the set's largest partitions to share a key with any match in the band."""
        n_partitions = (
            self.most_differences(math.isqrt(1 << band)) + 1 + EXTRA_PARTITIONS
        )
        partition_ids = ((shingles >> 32) * n_partitions >> 32).astype(np.intp)
        partition_hashes = splitmix64_mix(
            np.arange(n_partitions, dtype=np.uint64) + (band << 32)
        )
        np.add.at(partition_hashes, partition_ids, shingles)
        largest_first = np.argsort(
            -np.bincount(partition_ids, minlength=n_partitions), kind="stable"
        )
        return partition_hashes[
            largest_first[: self.most_differences(len(shingles)) + 1]
        ].view(np.int64)

    def sketch(self, sets: Sequence[np.ndarray]) -> list[pa.Array]:
        """Return each set's size bands and its partition keys across those bands."""
        bands = [list(self.bands(len(shingles))) for shingles in sets]
        keys = [
            np.concatenate([self.part_keys(shingles, band) for band in set_bands])
            for shingles, set_bands in zip(sets, bands)
        ]
        return [pa.array(bands), pa.array(keys)]

    def linked(self, payloads: Sequence[bytes]) -> Callable:
        """Build a tile's matcher, which filters by size and bitmap, then verifies the overlap."""
        sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = build_bitmaps(sets)

        def meets_threshold(
            overlaps: np.ndarray, probe: int, candidates: np.ndarray
        ) -> np.ndarray:
            return 100 * overlaps >= self.percent * (
                sizes[probe] + sizes[candidates] - overlaps
            )

        def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                meets_threshold(
                    overlap_upper_bounds(sizes, bitmaps, probe, candidates),
                    probe,
                    candidates,
                )
            ]
            overlaps = np.array(
                [
                    _intersection_size(sets[probe], sets[candidate])
                    for candidate in candidates
                ],
                int,
            )
            return candidates[meets_threshold(overlaps, probe, candidates)]

        return find_matches


def find_similar_groups(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Group similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the minimum id in the connected component. Texts are compared in full, and
    the threshold is inclusive. A text that is null or has no words matches nothing. Duplicate ids
    are deduplicated by keeping the text with the greatest hash. Rows with a null id are dropped,
    empty input returns no rows, and columns other than ``doc_id`` and ``text`` are ignored. The
    result is materialised to storage.
    """
    spark = documents.sparkSession
    output_path = scratch_path(spark, "similar")
    with scratch_scope(spark):
        schema = "bands array<long>, part_keys array<long>"
        sets = DistinctShingleSets(
            documents, config.shingle_words, config.sketch, schema
        )
        members = sets.members(
            connected_components(_build_shared_part_edges(sets.sketches))
        )
        banded_members = (
            members.join(
                sets.sketches.select("node", explode("bands").alias("band")), "node"
            )
            .withColumn("group_id", xxhash64("group_id", "band"))
            .select("group_id", "node", "weight")
        )
        roots = connect_matches(
            materialize(banded_members),
            sets.payloads(members),
            config.linked,
            config.block_weight,
            config.percent,
        )
        return write_table(sets.components(roots).drop("kept", "n_rows"), output_path)


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting a bit for each n-gram hash."""
    n_bits = 64 * math.ceil(BITS_PER_SHINGLE * max(map(len, sets)) / 64)
    bitmaps = np.zeros((len(sets), n_bits // 64), np.uint64)
    for bitmap, shingles in zip(bitmaps, sets):
        bits = np.zeros(n_bits, bool)
        bits[shingles % n_bits] = True
        bitmap[:] = np.packbits(bits).view(np.uint64)
    return bitmaps


def overlap_upper_bounds(
    sizes: np.ndarray, bitmaps: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of n-grams the probe set shares with each candidate."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    bitmap_bounds = (sizes[probe] + sizes[candidates] - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(sizes[probe], sizes[candidates]))


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def _build_shared_part_edges(sketches: DataFrame) -> DataFrame:
    """Build edges connecting all sets that share a partition key, with one shuffle on that key.

    Each batch connects its sets locally and emits each key once, so common keys do not cause skew.
    """
    schema = "part long, node long, root long"
    postings = sketches.select("node", "part_keys").mapInArrow(
        _emit_part_postings, schema
    )
    root = coalesce("root", F.min("node").over(Window.partitionBy("part")))
    return postings.select("node", root.alias("root")).filter("node != root").distinct()


def _emit_part_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct keys with their first node and a null root, then its local edges.

    Local edges already have a root and use their node id as ``part``.
    """
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["part_keys"].value_lengths().to_numpy()
        )
        keys = batch["part_keys"].flatten().to_numpy()
        unique_keys, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        null_roots = pa.nulls(len(unique_keys), pa.int64())
        yield pa.record_batch(
            {"part": unique_keys, "node": nodes[first_indices], "root": null_roots}
        )
        edges = np.array([nodes, nodes[first_indices][inverse]])
        edge_nodes, edge_roots = np.unique(edges[:, edges[0] != edges[1]], axis=1)
        yield pa.record_batch(
            {"part": edge_nodes, "node": edge_nodes, "root": edge_roots}
        )
