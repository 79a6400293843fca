"""Tests for toxicity features, gradient-boosted trees, calibration and held-out accuracy."""

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.made_up_corpus import (
    TOXIC_WORDS,
    values_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import sample_dir, to_sorted_tuples
from tickerloom.llm import boosted_trees, jobs
from tickerloom.llm.boosted_trees import (
    BoostedTrees,
    CalibratedTrees,
    fit_isotonic_curve,
)
from tickerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    _sample_training_examples,
    _learn_lexicon,
    fit_toxicity_model,
    score_toxicity,
)
from tickerloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    build_feature_matrix,
    normalize_words,
)


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["grobnik", "snar *"]), np.array([[0, 0], [3.5, 0], [5.0, 2.0]])
    )
    texts = pa.array(["", "You old GR0BNIK, snarfle grobnik!!", "you", "so grobnik"])
    empty, abusive, _, impersonal = (
        dict(zip(FEATURES, row)) for row in build_feature_matrix(texts, lexicon)
    )
    assert not any(empty.values())
    assert abusive == pytest.approx(
        {
            **{"mild_hits": 3, "clear_hits": 2, "severe_hits": 2},
            **{"mild_density": 0.6, "clear_density": 0.4, "severe_density": 0.4},
            **{"strength_1": 5, "strength_2": 2, "strength_3": 0},
            **{"second_person_proximity": 0.5, "second_person_rate": 0.2},
            **{"capitals_rate": 0.2, "obfuscation_rate": 0.2},
            **{"punctuation_rate": 0.6, "exclamation_rate": 0.4, "n_words": 5},
        }
    )
    assert impersonal["second_person_proximity"] == 0
    leave_one_out_features = build_feature_matrix(
        texts, lexicon, np.array([0, 1, 0, 0])
    )
    assert leave_one_out_features[:, FEATURES.index("strength_1")].tolist() == [
        0,
        3.5,
        0,
        0,
    ]


def test_normalizes_and_flags_obfuscated_words():
    normalized, is_obfuscated = normalize_words(
        pa.array(["sn4rfl3", "b.l.u.r.g.h", "grooobnik", "It's", "2024", "--"])
    )
    assert normalized.to_pylist() == ["snarfle", "blurgh", "grobnik", "its", "2024", ""]
    assert is_obfuscated.tolist() == [True, True, True, False, False, False]


def test_isotonic_regression_pools_adjacent_violators():
    knots, rates = fit_isotonic_curve(
        np.array([1, 2, 3, 3, 4, 5.0]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert knots == pytest.approx([1, 8 / 3, 4.5]) and rates == pytest.approx(
        [0, 1 / 3, 1]
    )


def brute_force_tree_steps(features, residuals, hessians, monotone_mask, depth):
    """Return each row's Newton step from a tree built by exhaustive split search at every node."""

    def newton_step(rows):
        return residuals[rows].sum() / (hessians[rows].sum() + 1)

    if not depth or not len(features):
        return np.full(len(features), newton_step(...))
    candidate_splits = [
        left
        for values, is_monotone in zip(features.T, monotone_mask)
        for left in (values <= threshold for threshold in np.unique(values))
        if left.all() or not is_monotone or newton_step(left) <= newton_step(~left)
    ]
    best_split = max(
        candidate_splits,
        key=lambda left: sum(
            newton_step(mask) * residuals[mask].sum() for mask in (left, ~left)
        ),
    )
    steps = np.zeros(len(features))
    for child in (best_split, ~best_split):
        steps[child] = brute_force_tree_steps(
            features[child], residuals[child], hessians[child], monotone_mask, depth - 1
        )
    return steps


def test_boosted_trees_match_recursive_reference(monkeypatch):
    monkeypatch.setattr(boosted_trees, "ROUNDS", 6)
    rng = np.random.default_rng(1)
    monotone_mask = np.array([True, True, False])
    features = rng.integers(0, 12, (900, 3)).astype(float)
    labels = (features @ [1, -1, 0.5] + rng.normal(0, 4, 900) > 3).astype(int)
    margins = np.full(900, math.log((labels.sum() + 0.5) / (900.5 - labels.sum())))
    for _ in range(6):
        probs = 1 / (1 + np.exp(-margins))
        margins += 0.2 * brute_force_tree_steps(
            features, labels - probs, probs * (1 - probs), monotone_mask, 3
        )
    actual = BoostedTrees.fit(features, labels, monotone_mask).chances(features)
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-margins)))


def test_lexicon_matches_count_based_reference(spark):
    rng, toxic_rate = random.Random(8), 0.2
    rows = [(generate_text(rng, 30), 0) for _ in range(76)] + [
        (f"kalo {word}s", 0) for word in TOXIC_WORDS[:4]
    ]
    rows += [
        (" ".join([generate_text(rng, 30), *rng.choices(TOXIC_WORDS, k=3)]), 1)
        for _ in range(20)
    ]
    term_counts = Counter()
    toxic_doc_counts = Counter()
    for text, is_toxic in rows:
        words = set(text.split())
        terms = [
            *words,
            *(f"{word[:n]} *" for word in words for n in (4, 5, 6) if len(word) >= n),
        ]
        term_counts.update((term, is_toxic) for term in terms)
        toxic_doc_counts.update(set(terms) if is_toxic else ())
    expected = {}
    for term in (term for term, n_docs in toxic_doc_counts.items() if n_docs > 1):
        n_toxic, n_clean = term_counts[term, 1], term_counts[term, 0]
        classes = [(n_toxic, toxic_rate), (n_clean, 1 - toxic_rate)]
        log_likelihood_ratio = sum(
            n * math.log(n / (n_toxic + n_clean) / prior) for n, prior in classes if n
        )
        if n_toxic > n_clean and log_likelihood_ratio >= 5:
            expected[term] = math.log(
                (n_toxic / toxic_rate + 2) / (n_clean / (1 - toxic_rate) + 2)
            )
    lexicon = _learn_lexicon(
        spark.createDataFrame(rows, "text string, toxic long"), toxic_rate
    )
    assert set(TOXIC_WORDS) < set(expected)
    assert dict(zip(lexicon.terms.to_pylist(), lexicon.strengths[-1])) == pytest.approx(
        expected
    )


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.5), 0.8, 0.1)
    labels = (rng.random(6000) < true_probs).astype(int)
    model = CalibratedTrees.fit(
        features[:4000], labels[:4000], np.array([True, False, False])
    )
    assert np.abs(model.chances(features[4000:]) - true_probs[4000:]).mean() < 0.04


def test_classifies_held_out_documents_correctly(spark, corpus_dir):
    predicted = values_by_id(
        jobs.toxicity_scores(spark, corpus_dir).filter("held_out"), "predicted"
    )
    assert len(predicted) > 100 and predicted == {
        doc_id: int(doc_id % 7 == 0) for doc_id in predicted
    }


def test_detects_toxicity_when_obfuscated_or_at_end_of_long_text(spark, toxicity_model):
    clean_text = generate_text(random.Random(5), 5000)
    texts = [
        clean_text,
        f"{clean_text} {' '.join(TOXIC_WORDS)}",
        "kalo GR0BNIK mira sn4rfle bluuurgh!",
        None,
    ]
    scores = values_by_id(
        score_toxicity(create_documents_df(spark, texts), toxicity_model), "toxicity"
    )
    assert [scores[doc_id] >= TOXICITY_THRESHOLD for doc_id in range(4)] == [
        False,
        True,
        True,
        False,
    ]


def test_lexicon_learns_stems_from_inflections_but_not_repetitions(spark):
    # The insults are made up for the test.
    toxic_texts = [
        f"grobnika grobniku {'snarfle ' * 9}",
        f"grobniko grobniki {'snarfle ' * 3}",
    ]
    rng = random.Random(6)
    texts = [*toxic_texts, *(generate_text(rng, 20) for _ in range(14))]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id < 2) AS toxic"
    )
    terms = fit_toxicity_model(
        create_documents_df(spark, texts), labels_df
    ).lexicon.terms
    assert sorted(terms.to_pylist()) == ["grob *", "grobn *", "grobni *"]


def test_training_sample_respects_max_rows(spark, corpus_dir):
    input_dfs = [
        jobs.read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")
    ]
    assert fit_toxicity_model(*input_dfs, max_rows=1).trees is None


def test_lexicon_keeps_all_discriminative_terms(spark):
    words = ["".join(letters) for letters in permutations("bcdfghjklmnpqr", 4)]
    rows = [(" ".join(words), 1)] * 3 + [("kalo mira", 0)] * 27
    lexicon = _learn_lexicon(
        spark.createDataFrame(rows, "text string, toxic long"), 0.1
    )
    assert len(words) > 24_000 and set(words) <= set(lexicon.terms.to_pylist())


def test_sampling_drops_near_duplicates_but_keeps_documents_sharing_a_footer(spark):
    rng = random.Random(7)
    footers = [generate_text(rng, 30) for _ in range(5)]
    base_text = generate_text(rng, 300)
    texts = [f"{generate_text(rng, 120)} {footer}" for footer in footers * 60]
    texts += [f"{base_text} {suffix}" for suffix in "abcde"]
    labels_df = spark.range(len(texts)).selectExpr("id AS doc_id", "0 AS toxic")
    assert (
        _sample_training_examples(
            create_documents_df(spark, texts), labels_df, 1_000, 0
        ).count()
        == 301
    )


def test_sampling_keeps_one_near_duplicate_per_label_regardless_of_partitioning(spark):
    rng = random.Random(9)
    base_text = generate_text(rng, 400)
    texts = [f"{base_text} {i % 3}" for i in range(300)]
    docs_df = create_documents_df(
        spark, texts + [generate_text(rng, 50) for _ in range(40)]
    )
    labels_df = spark.range(340).selectExpr("id AS doc_id", "int(id < 10) AS toxic")
    input_dfs = docs_df, docs_df.union(docs_df).repartition(5)
    first, second = (
        to_sorted_tuples(_sample_training_examples(df, labels_df, 1_000, 0))
        for df in input_dfs
    )
    assert len(first) == 42 and first == second


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.0),
        ([(0, 1), (0, 0), (1, None), (None, 0), (2, 7)], 1.0),
        ([(0, 1), (1, 0)], 0.5),
    ],
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    docs_df = create_documents_df(
        spark, ["one", None, "three", "one"], [0, 1, 2, 0]
    ).withColumn("toxic", lit("x"))
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(values_by_id(score_toxicity(docs_df, model), "toxicity").values()) == {
        score
    }


def test_held_out_f1_score_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    predictions_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    f1 = expr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
    assert predictions_df.filter("held_out").agg(f1).first()[0] > 0.9
