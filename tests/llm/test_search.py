"""Tests for dual-tree maximum inner product search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from tests.support import assert_same_table, sample_dir, to_sorted_tuples
from tickerloom.llm import jobs, search
from tickerloom.llm.cover_tree import CoverTree, DualTreeSearch
from tickerloom.llm.search import top_inner_products
from tickerloom.llm.statements import NEAREST_VECTORS_SQL

RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "random": RNG.integers(-99, 99, (600, 32)),
    "tied": RNG.integers(-1, 2, (600, 3)),
    "equal": np.ones((300, 4), int),
    "zero": np.zeros((50, 4), int),
    "mixed_norms": RNG.integers(-9, 9, (600, 5)) * 2 ** RNG.integers(0, 12, (600, 1)),
    "beyond_doubles": 2**29 + RNG.integers(0, 3, (200, 4)),
    "few": RNG.integers(-9, 9, (3, 2)),
    "clustered": RNG.integers(-999, 999, (40, 16)).repeat(100, 0)
    + RNG.integers(-9, 9, (4000, 16)),
}


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        candidates = [
            (-score, vec_id)
            for vec_id, score in enumerate((vectors @ vectors[query_id]).tolist())
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def build_dual_tree_search(vectors, query_ids):
    query_tree = CoverTree(query_ids, vectors[query_ids], leaf_size=4)
    return DualTreeSearch(
        query_tree, CoverTree(np.arange(len(vectors)), vectors, leaf_size=8), k=5
    )


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_dual_tree_search_matches_brute_force(shape):
    vectors = VECTOR_DATASETS[shape]
    query_ids = np.arange(0, len(vectors), 1 + len(vectors) // 70)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(vectors, query_ids, 5)
    ]
    assert sorted(zip(*build_dual_tree_search(vectors, query_ids).run())) == sorted(
        expected
    )


def test_prunes_most_pairs_for_clustered_vectors():
    tree_search = build_dual_tree_search(
        VECTOR_DATASETS["clustered"], np.arange(0, 4000, 10)
    )
    tree_search.run()
    assert tree_search.n_scored < 0.2 * 400 * 4000


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree(np.arange(600), VECTOR_DATASETS["mixed_norms"], leaf_size=4)
    for node in np.flatnonzero(~tree.is_leaf)[:, None]:
        children = tree.children(node)
        assert tree.members(children).tolist() == tree.members(node).tolist()
        centres = tree.points[tree.starts[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert tree.radii[children].max() < min(distances.min(), tree.radii[node[0]])


def test_blocked_search_matches_brute_force(spark):
    vectors = VECTOR_DATASETS["tied"][:120]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<int>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 4, block_rows=25
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(vectors, range(0, 120, 2), 4)


def test_prunes_most_query_block_pairs_for_clustered_vectors(spark, monkeypatch):
    original_search = search._CellIndex.search
    request_counts = []

    def search_spy(index, requests, k):
        request_counts.append(requests.count())
        return original_search(index, requests, k)

    monkeypatch.setattr(search._CellIndex, "search", search_spy)
    vectors = VECTOR_DATASETS["clustered"]
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, embedding array<int>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, block_rows=50
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(
        vectors, range(0, 4000, 20), 5
    )
    assert sum(request_counts) < 0.1 * 200 * 80


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.5, 0.0]),
        (4, [0.0, 9.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    vectors_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = vectors_df.selectExpr("*", "'x' AS score", "'x' AS tile_row")
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 5, 7)"), vectors_df, 5, block_rows=1
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 4, 0.5),
        (1, 3, 3, 0.0),
    ]
    assert not top_inner_products(vectors_df.limit(0), vectors_df, 5).collect()
    assert not top_inner_products(vectors_df, vectors_df.limit(0), 5).collect()


def test_nearest_vectors_job_matches_reference_sql(spark):
    conn = duckdb.connect()
    conn.sql(
        f"CREATE VIEW embeddings AS FROM '{sample_dir('sf0.1')}/embeddings.parquet'"
    )
    actual = jobs.nearest_vectors(spark, sample_dir("sf0.1")).toArrow()
    assert_same_table(actual, conn.sql(NEAREST_VECTORS_SQL).to_arrow_table())
