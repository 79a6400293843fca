"""Tests for MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    values_by_id,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_table, sample_dir, to_sorted_tuples
from tickerloom.llm import jobs
from tickerloom.llm.components import connected_components
from tickerloom.llm.linking import connect_matches
from tickerloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickerloom.llm.shingles import compute_shingle_sets
from tickerloom.llm.statements import NEAR_DUPLICATES_SQL


def least_reachable(n_nodes, edges):
    roots = np.arange(n_nodes)
    for src, dst in edges:
        low, high = sorted(roots[[src, dst]])
        roots[roots == high] = low
    return roots.tolist()


def brute_force_clusters(texts, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= percent * len(shingles[a] | shingles[b])
    ]
    roots = least_reachable(len(shingles), edges)
    return [
        (n, len(shingles[n]), roots[n], n == roots[n], 1) for n in range(len(shingles))
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    variants = [
        replace_random_words(
            rng, base_text, generate_text(rng, rng.randint(0, 5), "bb").split()
        )
        for _ in range(200)
    ]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], ["changed"]))
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    words = [f"w{i}" for i in range(24)]
    threshold_cases = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    tokenization_cases = [
        "Two Words",
        "two\t\x0bwords ",
        "two\xa0words",
        "É",
        "é",
        f"{LONG_TEXT} more",
    ]
    texts = [
        *variants,
        *edit_chain,
        *prefixed_texts,
        *threshold_cases,
        *tokenization_cases,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), MinHash(percent=85, block_weight=16)
    )
    assert to_sorted_tuples(groups_df) == brute_force_clusters(texts, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 80)
    doc_ids = [5, 3, 3, 7, 7, None, None, 8, 9]
    docs_df = create_documents_df(
        spark,
        [f"{text} more", text, text, "one", "other", text, text, None, None],
        doc_ids,
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("kept", "node", "n_rows", "row")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = to_sorted_tuples(deduplicated_df)
    assert [row[0] for row in actual] == [None, None, 3, 7, 8, 9] and set(
        actual
    ) <= set(to_sorted_tuples(docs_df))


def test_empty_input_returns_no_groups(spark):
    assert not find_near_duplicate_groups(create_documents_df(spark, [])).collect()


def test_signature_collisions_follow_binomial_distribution():
    minhash = MinHash(percent=80)
    rng = random.Random(2)
    word_lists = [[str(rng.random()) for _ in range(104)] for _ in range(500)]
    batches = [[" ".join(words[:size]) for words in word_lists] for size in (104, 84)]
    full_signatures, prefix_signatures = (
        minhash.signatures(compute_shingle_sets(pa.array(batch))) for batch in batches
    )
    collisions = (full_signatures == prefix_signatures).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, abs=0.6)
    assert collisions.var() == pytest.approx(96 * 0.8 * 0.2, rel=0.2)
    assert collisions.min() > minhash.min_collisions == 56


def test_comparison_count_is_linear_when_all_members_match(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all(node, candidates):
        comparison_count.add(len(candidates))
        return candidates

    members_df = spark.range(5000).selectExpr(
        "0L AS group_id", "id AS node", "1 AS weight"
    )
    roots_df = connect_matches(
        members_df,
        members_df.selectExpr("node", "X'' AS payload"),
        lambda _: match_all,
        50,
    )
    assert values_by_id(roots_df, "root", "node") == dict.fromkeys(range(1, 5000), 0)
    assert comparison_count.value < 2 * 5000


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, n) for n in range(200, 280)),
        (290, 290),
        (291, 292),
        (292, 291),
    ]
    edges_df = spark.createDataFrame(edges, "node long, root long").repartition(6)
    expected = {
        n: root for n, root in enumerate(least_reachable(300, edges)) if n != root
    }
    assert (
        values_by_id(connected_components(edges_df, edges_per_task=80), "root", "node")
        == expected
    )


def test_near_duplicates_job_matches_reference_sql(spark):
    conn = duckdb.connect()
    conn.sql(
        f"CREATE VIEW documents AS FROM '{sample_dir('sf0.01')}/documents.parquet'"
    )
    actual = jobs.near_duplicates(spark, sample_dir("sf0.01")).toArrow()
    assert_same_table(actual, conn.sql(NEAR_DUPLICATES_SQL).to_arrow_table())
