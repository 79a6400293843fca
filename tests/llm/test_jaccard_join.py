"""Tests for the exact Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_random_words,
)
from tests.llm.test_minhash import least_reachable
from tests.support import assert_same_table, sample_dir, to_sorted_tuples
from tickerloom.llm import jobs, linking
from tickerloom.llm.jaccard_join import (
    JaccardJoin,
    build_bitmaps,
    overlap_upper_bounds,
    find_similar_groups,
)
from tickerloom.llm.minhash import MinHash, find_near_duplicate_groups
from tickerloom.llm.prefix_filter import needed_blocks
from tickerloom.llm.statements import SIMILAR_DOCUMENTS_SQL


def brute_force_clusters(texts, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words}
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            least_reachable(len(shingle_sets), edges),
        )
    )


def make_overlapping_sets(seed, n_common, n_left_only, n_right_only):
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_left_only + n_common + n_right_only, np.uint64
    )
    return np.sort(hashes[: n_left_only + n_common]), np.sort(hashes[n_left_only:])


@pytest.mark.parametrize("percent", [90, 60])
def test_groups_match_brute_force(spark, percent):
    rng = random.Random(percent)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    max_edits = (100 - percent) // 2
    edits = [
        generate_text(rng, rng.randint(1, max_edits), "bb").split() for _ in range(200)
    ]
    near_duplicates = [
        replace_random_words(rng, base, new_words) for new_words in edits
    ]
    truncated = [text[: rng.randint(700, 900)] for text in near_duplicates[:60]]
    shared_prefix = [
        f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    increasing_length = [
        " ".join(map(str, range(size))) for size in [*range(1, 30), 92, 102, 114]
    ]
    text_variants = [
        "Two Words",
        "two\t\x0bwords ",
        "two\xa0words",
        "É",
        "é",
        f"{LONG_TEXT} more",
    ]
    texts = [
        *near_duplicates,
        *truncated,
        *shared_prefix,
        *increasing_length,
        *text_variants,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    result_df = find_similar_groups(
        create_documents_df(spark, texts), JaccardJoin(percent, block_weight=8)
    )
    assert to_sorted_tuples(result_df) == brute_force_clusters(texts, percent)


@settings(deadline=None)
@given(st.integers(0, 99), st.integers(1, 3_000), st.integers(30, 100), st.floats(0, 1))
def test_sets_at_threshold_share_a_blocking_key(seed, n_common, percent, left_fraction):
    join = JaccardJoin(percent)
    n_differing = 100 * n_common // percent - n_common
    n_left_only = round(left_fraction * n_differing)
    _, keys = join.sketch(
        make_overlapping_sets(seed, n_common, n_left_only, n_differing - n_left_only)
    )
    assert len(np.intersect1d(keys[0].values, keys[1].values))


@given(
    st.integers(0, 99), st.integers(1, 500), st.integers(0, 500), st.integers(0, 500)
)
def test_bitmap_overlap_upper_bound_is_tight(seed, n_common, n_left_only, n_right_only):
    sets = make_overlapping_sets(seed, n_common, n_left_only, n_right_only)
    (bound,) = overlap_upper_bounds(
        np.array([len(hashes) for hashes in sets]),
        build_bitmaps(sets),
        0,
        np.array([1]),
    )
    assert n_common <= bound <= n_common + 6 + (n_left_only + n_right_only) // 3


@pytest.mark.parametrize(
    ("join", "n_own_words"),
    [
        (lambda df: find_similar_groups(df, JaccardJoin(block_weight=32)), 8),
        (
            lambda df: find_near_duplicate_groups(
                df, MinHash(percent=85, block_weight=32)
            ),
            12,
        ),
    ],
    ids=["exact", "minhash"],
)
def test_templated_texts_avoid_all_pairs_block_comparison(
    spark, monkeypatch, join, n_own_words
):
    """Filled templates do not match each other, but each matches its unfilled template."""
    block_counts = []

    def needed_blocks_spy(members_df, percent):
        blocks_df = needed_blocks(members_df, percent)
        block_counts.append(blocks_df.count())
        return blocks_df

    def fill_template(template, n_texts):
        suffixes = (
            " ".join(f"own{n}x{i}" for i in range(n_own_words)) for n in range(n_texts)
        )
        return [f"{template} {suffix}" for suffix in suffixes]

    monkeypatch.setattr(linking, "needed_blocks", needed_blocks_spy)
    template_a = generate_text(random.Random(1), 100)
    template_b = generate_text(random.Random(2), 100)
    result_df = join(
        create_documents_df(
            spark,
            [
                template_a,
                *fill_template(template_a, 2_000),
                *fill_template(template_b, 4_000),
            ],
        )
    )
    assert [row[2] for row in to_sorted_tuples(result_df)] == [0] * 2_001 + list(
        range(2_001, 6_001)
    )
    assert sum(block_counts) < 1.2 * 2_000


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(random.Random(1), 80)
    docs_df = create_documents_df(
        spark, [f"{text} more", text, text, text, None, ""], [5, 3, 3, None, 8, 9]
    )
    colliding_columns = {
        name: lit("old") for name in ("node", "n_shingles", "component_id", "bands")
    }
    result_df = find_similar_groups(docs_df.withColumns(colliding_columns))
    assert to_sorted_tuples(result_df) == [(3, 78, 3), (5, 79, 3), (8, 0, 8), (9, 0, 9)]


def test_empty_input_returns_no_groups(spark):
    assert not find_similar_groups(create_documents_df(spark, [])).collect()


def test_similarity_job_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{sample_dir('sf0.01')}/documents.parquet'"
    )
    actual = jobs.similar_documents(spark, sample_dir("sf0.01")).toArrow()
    assert_same_table(actual, connection.sql(SIMILAR_DOCUMENTS_SQL).to_arrow_table())
