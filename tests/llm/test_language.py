"""Tests for language identification against a naive Bayes reference and held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.made_up_corpus import values_by_id, create_documents_df, generate_text
from tests.support import sample_dir, to_sorted_tuples
from tickerloom.llm import jobs
from tickerloom.llm.language import (
    MAX_LANGUAGES,
    MAX_NGRAM_ORDER,
    fit_language_model,
    identify_languages,
)


def extract_char_ngrams(text):
    padded = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    orders = range(1, MAX_NGRAM_ORDER + 1)
    return [padded[i : i + n] for n in orders for i in range(len(padded) - n + 1)]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def test_scores_match_naive_bayes_on_exact_ngrams(spark):
    train_rows = [
        ("The cat, the hat.", "en"),
        ("that", "en"),
        ("Der Hut; die Tür", "de"),
        ("zzz", None),
    ]
    texts = ["the Tür", "hut", "HAT 42 qq"]
    counts_by_lang = {
        lang: Counter(
            ngram
            for text, label in train_rows
            if label == lang
            for ngram in extract_char_ngrams(text)
        )
        for lang in ("de", "en")
    }
    known_ngrams = set().union(*counts_by_lang.values())
    predictions_df = identify_languages(
        create_documents_df(spark, texts).coalesce(1),
        fit_language_model(create_labelled_df(spark, train_rows)),
    )
    for text, (_, _, predicted_lang, score) in zip(
        texts, to_sorted_tuples(predictions_df)
    ):
        raw_scores = {}
        for (lang, counts), prior in zip(counts_by_lang.items(), (1 / 3, 2 / 3)):
            likelihoods = [
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(known_ngrams))
                for ngram in extract_char_ngrams(text)
                if ngram in known_ngrams
            ]
            raw_scores[lang] = (prior * math.prod(likelihoods)) ** (1 / MAX_NGRAM_ORDER)
        assert predicted_lang == max(raw_scores, key=raw_scores.get)
        assert score == pytest.approx(
            raw_scores[predicted_lang] / sum(raw_scores.values()), rel=1e-5
        )


def test_model_is_independent_of_partitioning(spark, corpus_dir, language_model):
    repartitioned_df = (
        jobs.read_corpus(spark, corpus_dir).filter(~jobs.is_held_out()).repartition(5)
    )
    assert np.array_equal(
        fit_language_model(repartitioned_df).log_probabilities,
        language_model.log_probabilities,
    )


def test_prediction_uses_full_text(spark, language_model):
    rng = random.Random(0)
    text = f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 20_000, 'cc')}"
    assert values_by_id(
        identify_languages(create_documents_df(spark, [text]), language_model),
        "lang_pred",
    ) == {0: "cc"}


def test_texts_without_letters_are_undetermined(spark, language_model):
    predictions_df = identify_languages(
        create_documents_df(spark, [None, "", "12 ² ?!", "😀"]), language_model
    )
    assert set(to_sorted_tuples(predictions_df.select("lang_pred", "lang_score"))) == {
        ("und", 0.0)
    }


def test_ties_empty_training_data_and_too_many_labels(spark):
    docs_df = create_documents_df(spark, ["same"])
    tied_model = fit_language_model(
        create_labelled_df(spark, [("same", "zz"), ("same", "yy")])
    )
    assert to_sorted_tuples(identify_languages(docs_df, tied_model)) == [
        (0, "same", "yy", 0.5)
    ]
    assert to_sorted_tuples(
        identify_languages(docs_df, fit_language_model(create_labelled_df(spark, [])))
    ) == [(0, "same", "und", 0.0)]
    null_text_model = fit_language_model(create_labelled_df(spark, [(None, "yy")]))
    assert to_sorted_tuples(identify_languages(docs_df, null_text_model)) == [
        (0, "same", "yy", 1.0)
    ]
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "'a' AS text", "string(id) AS lang"
            )
        )


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    predictions_df = jobs.language_predictions(spark, data_dir).join(
        jobs.read_corpus(spark, data_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang_pred = lang)")))
        .first()[0]
        > 0.95
    )
