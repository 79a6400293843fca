"""Tests for spelling groups and the FM-index against brute-force enumeration of single edits."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import to_sorted_tuples
from tickerloom.llm import spelling
from tickerloom.llm.fm_index import WordIndex
from tickerloom.llm.spelling import SpellingConfig, group_spellings, extract_words


def single_edits(word, alphabet):
    edits = {
        word[:i] + inserted + word[i + n_deleted :]
        for i in range(len(word) + 1)
        for inserted in ["", *alphabet]
        for n_deleted in (0, 1)
    }
    return edits - {word}


def brute_force_spelling_groups(occurrences, config=SpellingConfig()):
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if count >= config.min_count
    }
    counts = {
        word: count
        for word, count in counts.items()
        if len(word or "") >= config.min_length
    }
    alphabet = set("".join(counts))
    neighbours = {word: single_edits(word, alphabet) & counts.keys() for word in counts}
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= config.dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            w,
            forms.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(forms.get(w)),
        )
        for w in sorted(counts)
    ]


def create_occurrences_df(spark, words):
    return create_documents_df(spark, words).withColumnRenamed("text", "word")


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=5), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_disjoint_spans_find_each_single_edit_neighbour_once(vocabulary, span):
    words = sorted(vocabulary)
    queries = [
        (word_id, start, min(start + span, len(word) + 1))
        for word_id, word in enumerate(words)
        for start in range(0, len(word) + 1, span)
    ]
    query_ids, neighbour_ids = WordIndex(words).one_edit_away(*np.transpose(queries))
    actual = sorted(
        (words[queries[query_id][0]], words[neighbour_id])
        for query_id, neighbour_id in zip(query_ids, neighbour_ids)
    )
    assert actual == sorted(
        (w, neighbour)
        for w in words
        for neighbour in single_edits(w, "abé😀") & vocabulary
    )


@pytest.mark.parametrize("shard_letters", [200_000, 300])
def test_spelling_groups_match_brute_force(spark, shard_letters):
    rng = random.Random(0)
    stems = ["".join(rng.choices("abÉ", k=rng.randint(4, 8))) for _ in range(900)]
    words = [*stems, *(f"averylongbeginning{stem}" for stem in stems[:300])]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 5, 5, 5, 25, 125]))
    ]
    config = SpellingConfig(shard_letters=shard_letters)
    actual = to_sorted_tuples(
        group_spellings(create_occurrences_df(spark, occurrences), config)
    )
    assert actual == brute_force_spelling_groups(occurrences, config)
    assert any(form and form != root for _, form, root, *_ in actual)


def test_resolves_correction_chain_and_breaks_ties_alphabetically(spark):
    counts = {
        "colour": 125,
        "colous": 25,
        "colouz": 25,
        "colousz": 5,
        "coloured": 4,
        "color": 999,
    }
    groups_df = group_spellings(
        create_occurrences_df(spark, list(Counter(counts).elements()))
    )
    assert to_sorted_tuples(groups_df) == [
        ("colour", None, "colour", 125, 2, None),
        ("colous", "colour", "colour", 25, 3, 125),
        ("colousz", "colous", "colour", 5, 2, 25),
        ("colouz", "colour", "colour", 25, 3, 125),
    ]


def test_common_prefix_does_not_skew_shards(spark):
    word_expr = "'averylongbeginning' || hex(id * 257) AS word"
    vocabulary_df = spark.range(4_000).selectExpr(word_expr, "9L AS n")
    shards_df = spelling._assign_shards(
        vocabulary_df, SpellingConfig(shard_letters=10_000)
    )
    shard_sizes_df = shards_df.groupBy("shard").agg(
        F.sum(length("word")).alias("letters")
    )
    assert shard_sizes_df.agg(F.max("letters")).first()[0] < 40_000


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    words_df = extract_words(
        create_documents_df(
            spark, ["ÉCOLE l'Été 4×4,Straße_ŁÓDŹ", None, ""], [None, 1, 2]
        )
    )
    assert [tuple(row) for row in words_df.collect()] == [
        (None, word) for word in ["École", "l", "Été", "×", "straße", "Ód"]
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_word = "ab" * 700
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{long_word} {'z' * 200_000}"] * 5,
        *[f"x{long_word}"] * 25,
    ]
    colliding_columns = {
        name: lit("old") for name in ("run", "n", "form", "root", "start")
    }
    words_df = extract_words(
        create_documents_df(spark, texts).withColumns(
            colliding_columns | {"word": lit("old")}
        )
    )
    with_nulls_df = words_df.unionByName(
        create_occurrences_df(spark, [None] * 9)
    ).withColumns(colliding_columns)
    assert to_sorted_tuples(group_spellings(with_nulls_df)) == [
        (long_word, f"x{long_word}", f"x{long_word}", 5, 1, 25),
        (f"x{long_word}", None, f"x{long_word}", 25, 1, None),
        ("z" * 200_000, None, "z" * 200_000, 5, 0, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert not group_spellings(extract_words(create_documents_df(spark, []))).collect()
