"""Deduplicate a corpus by shingle set so that similarity joins never compare exact duplicates."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickerloom.llm.shingles import compute_shingle_sets
from tickerloom.llm.texts import text_or_empty, with_computed_columns
from tickerloom.operators.joins import broadcast_if_small, join_salted
from tickerloom.storage import materialize

# Shingles per unit of weight when sizing document blocks. Each document weighs at least one unit.
SHINGLES_PER_WEIGHT = 4096

Sketcher = Callable[[Sequence[np.ndarray]], list]


class DistinctShingleSets:
    """Materialized summaries of the distinct shingle sets in a corpus.

    A set's ``node`` is the minimum id of the documents that share it. The full sets are as large as
    the corpus, so they are recomputed on demand. ``sketches`` has one row per non-empty set, with
    the columns produced by ``sketch``.
    """

    def __init__(
        self, documents: DataFrame, width: int, sketch: Sketcher, schema: str
    ) -> None:
        self._width = width
        self._texts = documents.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long").alias("node"),
            xxhash64("text").alias("version"),
            "text",
        )
        sketched = with_computed_columns(
            self._texts,
            partial(_summarize_shingle_sets, width=width, sketch=sketch),
            f"n_shingles long, digest binary, {schema}",
            text_or_empty(),
        ).drop("text")
        summaries = materialize(
            sketched.withColumn("row_no", monotonically_increasing_id())
        )
        canonical_row = F.max(
            struct("version", "row_no", "n_shingles", "digest")
        ).alias("row")
        self._documents = materialize(
            summaries.groupBy("node")
            .agg(canonical_row, count("*").alias("n_versions"))
            .select("node", "row.*", "n_versions")
        )
        min_node_aggs = [
            min_by(c, "node").alias(c) for c in ("row_no", "version", "n_shingles")
        ]
        self._sets = materialize(
            self._documents.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                count("*").alias("n_rows"), F.min("node").alias("node"), *min_node_aggs
            )
        )
        representative_rows = broadcast_if_small(self._sets.select("row_no"))
        self.sketches = summaries.join(representative_rows, "row_no", "left_semi")

    def members(self, clusters: DataFrame) -> DataFrame:
        """Return all cluster nodes, including roots, with a weight and the root as ``group_id``."""
        with_roots = clusters.union(clusters.select("root", "root").distinct())
        weight_expr = f"ceil(n_shingles / {SHINGLES_PER_WEIGHT}) AS weight"
        members = with_roots.join(self._sets, "node")
        return materialize(
            members.selectExpr("root AS group_id", "node", "version", weight_expr)
        )

    def payloads(self, members: DataFrame) -> DataFrame:
        """Return each member's ``node`` with its full sorted set serialized as ``payload``."""
        member_keys = broadcast_if_small(members.select("node", "version"))
        member_texts = self._texts.join(member_keys, ["node", "version"], "left_semi")
        serialize = partial(_serialize_shingle_sets, width=self._width)
        sets = with_computed_columns(
            member_texts, serialize, "payload binary", text_or_empty()
        )
        return materialize(sets.select("node", "payload"))

    def components(self, roots: DataFrame) -> DataFrame:
        """Assign each document to the component of its shingle set.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.
        """
        set_roots = self._sets.join(roots, "node", "left").selectExpr(
            "digest", "n_rows", "coalesce(root, node) AS least"
        )
        nonempty_docs = join_salted(
            self._documents.filter("n_shingles > 0"), set_roots, ["digest"], ["node"]
        )
        empty_docs = self._documents.filter("n_shingles = 0").withColumn(
            "least", col("node")
        )
        return nonempty_docs.unionByName(
            empty_docs, allowMissingColumns=True
        ).selectExpr(
            "node AS doc_id",
            "n_shingles",
            "least AS component_id",
            "node = least AS kept",
            "n_versions AS n_rows",
        )


def _summarize_shingle_sets(texts: pa.Array, width: int, sketch: Sketcher) -> list:
    sets = compute_shingle_sets(texts, width)
    digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
    return [np.array([len(shingles) for shingles in sets]), digests, *sketch(sets)]


def _serialize_shingle_sets(texts: pa.Array, width: int) -> list[pa.Array]:
    return [
        pa.array(
            [shingles.tobytes() for shingles in compute_shingle_sets(texts, width)]
        )
    ]
