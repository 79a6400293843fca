"""Exact top-k maximum inner product search, for query sets and tables of any size.

Vectors are partitioned into cells by the upper nodes of a cover tree. Oversized cells are split
into blocks by id hash, so duplicate vectors cannot skew a task. Each query first searches one block
of its most promising cell, then only the cells whose covering radius allows them to reach its k-th
score. Each task runs a dual-tree search over its queries and vectors, and only the top k per query
are shuffled downstream. Pruning has little effect on unclustered vectors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tickerloom.llm.cells import Centroids, to_padded_matrix
from tickerloom.llm.cover_tree import CoverTree, DualTreeSearch
from tickerloom.llm.texts import with_computed_columns
from tickerloom.storage import materialize

BLOCK_ROWS = 8192
TILE_KEYS = ("cell", "block", "query_block")


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    all_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties are broken by the smaller id. If there are fewer than ``k`` candidates, all
    are returned. Scores of integer vectors are exact as long as they fit in 64 bits. Shorter
    vectors are zero-padded. Rows with a null id or an invalid vector are dropped, and duplicate ids
    keep their greatest vector. If either input is empty, so is the result.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integral else "double"
    queries, vectors = _prepare_vectors(queries, element_type), _prepare_vectors(
        vectors, element_type
    )
    (n_queries, query_width), (n_vectors, vector_width) = (
        df.selectExpr("count(*)", "max(size(embedding))").first()
        for df in (queries, vectors)
    )
    if not n_queries or not n_vectors:
        schema = f"query_id long, rank int, vec_id long, score {element_type}"
        return queries.sparkSession.createDataFrame([], schema)
    index = _CellIndex(
        vectors, n_vectors, max(query_width, vector_width), block_rows, element_type
    )

    seeded_queries = index.with_first_block(queries)
    initial_matches = materialize(index.search(seeded_queries, k))
    thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        expr(f"IF(count(*) = {k}, double(min(score)), NULL) AS bar")
    )
    remaining_matches = index.search(
        index.further_blocks(seeded_queries.join(thresholds, "vec_id", "left")), k
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_matches.union(remaining_matches)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class _CellIndex:
    """Vectors partitioned by ``cell`` and ``block``. Broadcast data has only one row per cell."""

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        width: int,
        block_rows: int,
        element_type: str,
    ) -> None:
        self._width = width
        self._block_rows = block_rows
        self._number = element_type
        self._cells = Centroids.over(vectors, math.ceil(n_vectors / block_rows), width)
        schema = "cell long, distance double"
        assigned = materialize(
            with_computed_columns(vectors, self._cells.nearest, schema, "embedding")
        )
        n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
        cell_stats = (
            assigned.groupBy("cell")
            .agg(n_blocks, F.max("distance").alias("radius"))
            .toArrow()
        )
        self._radii = np.full(len(self._cells.centres), -1.0)
        self._radii[cell_stats["cell"].to_numpy()] = cell_stats["radius"].to_numpy()
        self._sizes = broadcast(
            vectors.sparkSession.createDataFrame(cell_stats.drop("radius"))
        )
        self._vectors = self._in_one_block(assigned.drop("distance"))

    def with_first_block(self, queries: DataFrame) -> DataFrame:
        """Add the ``cell`` and ``block`` each query searches to get its initial k-th score."""
        select_cell = partial(self._cells.most_promising, radii=self._radii)
        assigned = with_computed_columns(queries, select_cell, "cell long", "embedding")
        return materialize(self._in_one_block(assigned))

    def further_blocks(self, seeded_queries: DataFrame) -> DataFrame:
        """Return a row per query and unsearched block whose cell can reach threshold ``bar``."""
        find_cells = partial(self._cells.within_reach, radii=self._radii)
        return (
            materialize(
                with_computed_columns(
                    seeded_queries, find_cells, "cells array<long>", "embedding", "bar"
                )
            )
            .selectExpr(
                "vec_id",
                "embedding",
                "(cell, block) AS first",
                "explode(cells) AS cell",
            )
            .join(self._sizes, "cell")
            .withColumn("block", expr("explode(sequence(0L, n_blocks - 1))"))
            .filter("(cell, block) != first")
        )

    def search(self, requests: DataFrame, k: int) -> DataFrame:
        """Return each request's top ``k`` in its block. Unrequested blocks are not shuffled."""
        n_query_blocks = ceil(count("*") / self._block_rows).alias("n_query_blocks")
        requested_blocks = materialize(
            requests.groupBy("cell", "block").agg(n_query_blocks)
        )
        grouped_queries, grouped_vectors = (
            df.join(requested_blocks, ["cell", "block"])
            .selectExpr(
                "cell", "block", f"{query_block} AS query_block", "vec_id", "embedding"
            )
            .toDF(*TILE_KEYS, "vec_id", "embedding")
            .groupBy(*TILE_KEYS)
            for df, query_block in (
                (requests, "pmod(bigint(hash(vec_id)), n_query_blocks)"),
                (self._vectors, "explode(sequence(0L, n_query_blocks - 1))"),
            )
        )
        width = self._width

        def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return _search_tile(queries, vectors, width, k)

        schema = f"query_id long, vec_id long, score {self._number}"
        return grouped_queries.cogroup(grouped_vectors).applyInArrow(
            search_tile, schema
        )

    def _in_one_block(self, df: DataFrame) -> DataFrame:
        block = pmod(xxhash64("vec_id"), col("n_blocks"))
        return df.join(self._sizes, "cell").withColumn("block", block).drop("n_blocks")


def _prepare_vectors(df: DataFrame, element_type: str) -> DataFrame:
    return materialize(
        df.filter(col("vec_id").isNotNull() & is_valid_vector())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").cast(f"array<{element_type}>").alias("embedding"))
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, width: int, k: int) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(vectors):
        types = [pa.int64(), pa.int64(), queries["embedding"].type.value_type]
        return pa.schema(zip(names, types)).empty_table()
    sorted_tables = (table.sort_by("vec_id") for table in (queries, vectors))
    trees = (
        CoverTree(t["vec_id"].to_numpy(), to_padded_matrix(t["embedding"], width))
        for t in sorted_tables
    )
    return pa.table(list(DualTreeSearch(*trees, k).run()), names)
