"""Tests for collocation mining against a brute-force reference that scores every phrase."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_table, sample_dir, to_sorted_tuples
from tickerloom.llm import collocations, jobs
from tickerloom.llm.collocations import CollocationConfig, top_collocations
from tickerloom.llm.phrase_counts import count_around
from tickerloom.llm.statements import PHRASE_COLLOCATIONS_SQL


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def runs(words, max_length):
    lengths = range(1, max_length + 1)
    return [tuple(words[i : i + k]) for k in lengths for i in range(len(words) - k + 1)]


def brute_force_collocations(rows, config):
    counts_by_lang, ranking = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts_by_lang["und" if lang is None else lang].update(
                runs(words, config.max_words)
            )
    for lang, freq in sorted(counts_by_lang.items()):
        candidates = {
            ngram: count
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= config.min_count
        }
        subsumed = {
            subphrase
            for phrase, count in candidates.items()
            for subphrase in runs(phrase, len(phrase) - 1)
            if 100 * count >= config.absorbed_percent * freq[subphrase]
        }
        scored, n_words = [], sum(
            count for ngram, count in freq.items() if len(ngram) == 1
        )
        for words in candidates.keys() - subsumed:
            splits = [(freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))]
            score, k = min(
                (2_000_000 * freq[words] // sum(split), k)
                for k, split in enumerate(splits)
            )
            scored.append((" ".join(words), freq[words], *splits[k], n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], start=1)
        ]
    return ranking


@pytest.fixture(scope="module")
def rows():
    """Return synthetic texts with common and rare words, overlapping idioms, and tied bigrams."""
    rng = random.Random(0)
    idioms = ["New York", "new york city", "as well as", "ha ha ha", "of the year"]
    idioms += ["É é\xa0x", "a b c d e"]
    terms = [
        *"the of and to in york well year".split(),
        *idioms,
        *(f"p{n} q{n}" for n in range(6)),
    ]
    weights = [1 / (1 + i) for i in range(len(terms))]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]

    def generate_document():
        return "".join(
            term + rng.choice(separators) for term in rng.choices(terms, weights, k=40)
        )

    tied_rows = [("tied", f"x{n} y{n}. 😀{n} z{n}. ｚ{n} w{n}") for n in range(8)] * 4
    return [
        *((lang, generate_document()) for lang in ["aa", "", None, "und"] * 25),
        *tied_rows,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        CollocationConfig(min_count=3),
        CollocationConfig(top=10, min_count=3, widening=2, max_frontier=200),
        CollocationConfig(top=40, min_count=4, max_words=2),
    ],
    ids=["all", "pruned", "pairs"],
)
def test_ranking_matches_brute_force(spark, rows, settings):
    assert to_sorted_tuples(
        top_collocations(create_corpus_df(spark, rows), settings)
    ) == brute_force_collocations(rows, settings)


def test_bounds_prune_most_phrases_before_expansion(spark, rows, monkeypatch):
    frontier_sizes = []

    def count_around_spy(texts_df, frontier_df, *limits):
        frontier_sizes.append(frontier_df.count())
        return count_around(texts_df, frontier_df, *limits)

    monkeypatch.setattr(collocations, "count_around", count_around_spy)
    config = CollocationConfig(top=3, min_count=3, max_words=5, widening=4)
    assert to_sorted_tuples(
        top_collocations(create_corpus_df(spark, rows), config)
    ) == brute_force_collocations(rows, config)
    candidates = brute_force_collocations(
        rows, replace(config, top=10**6, absorbed_percent=101)
    )
    assert sum(frontier_sizes) < len(candidates) / 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(lang, text) for text in EDGE_CASE_TEXTS for lang in (None, None, "aa")]
    colliding_columns = {
        name: lit("old") for name in ("phrase", "a", "n", "score", "rank")
    }
    config = CollocationConfig(top=5, min_count=6, max_words=3, widening=10_000)
    result_df = top_collocations(
        create_corpus_df(spark, rows).withColumns(colliding_columns), config
    )
    assert to_sorted_tuples(result_df) == brute_force_collocations(rows, config) != []


def test_empty_input_returns_no_collocations(spark):
    assert not top_collocations(create_corpus_df(spark, [])).collect()


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 - 1
    left_count = 2**62
    right_count = 2**63 - 1
    counts_df = spark.createDataFrame(
        [(phrase_count, left_count, right_count)], "a long, l long, r long"
    )
    (score,) = counts_df.selectExpr(collocations._dice_score_sql("l", "r")).first()
    assert score == 2_000_000 * phrase_count // (left_count + right_count)


def test_collocations_job_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{sample_dir('sf0.01')}/documents.parquet'"
    )
    actual = jobs.phrase_collocations(spark, sample_dir("sf0.01")).toArrow()
    assert_same_table(actual, connection.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table())
