"""Fixtures for the corpus operator tests."""

import os
import random

import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import (
    TOXIC_WORDS,
    SYLLABLES,
    generate_text,
    replace_random_words,
)
from tickerloom.llm import jobs


@pytest.fixture(scope="session")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    """Return a corpus directory with 600 synthetic documents, of which every seventh is toxic."""
    rng = random.Random(1)
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for doc_id in range(600):
        language = list(SYLLABLES)[doc_id % 3]
        is_toxic = doc_id % 7 == 0
        text = generate_text(rng, rng.randint(20, 120), language)
        text = replace_random_words(
            rng, text, rng.choices(TOXIC_WORDS, k=rng.randint(2, 4) * is_toxic)
        )
        rows.append((doc_id, text, language, "made-up", len(text), int(is_toxic)))
    corpus_df = spark.createDataFrame(
        rows,
        "doc_id long, text string, lang string, source string, n_chars long, toxic int",
    ).coalesce(2)
    corpus_df.drop("toxic").write.parquet(f"{output_dir}/documents.parquet")
    label_with_nulls = when(col("doc_id") % 50 != 1, col("toxic")).alias("toxic")
    corpus_df.select("doc_id", label_with_nulls).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return output_dir


@pytest.fixture(scope="session")
def language_model(spark, corpus_dir):
    return jobs.train_language_model(spark, corpus_dir)


@pytest.fixture(scope="session")
def toxicity_model(spark, corpus_dir):
    return jobs.train_toxicity_model(spark, corpus_dir)
