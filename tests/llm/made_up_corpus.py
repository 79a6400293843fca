"""Synthetic text generators and edge-case inputs that every operator must handle."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ra tu ne so vi pa de".split(),
    "bb": "sch öl ung erz ach ütz ein pf ich wa".split(),
    "cc": "да не ко ми ру ло ста пре ов ен".split(),
}
# Nonsense words that stand in for toxic terms in these tests.
TOXIC_WORDS = ["grobnik", "snarfle", "blurgh", "wretchit", "fumblor"]
LONG_TEXT = " ".join(f"word{i % 50_000}" for i in range(120_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "123 456 !!!",
    "x",
    "\0",
    "😀 漢字 İß",
    "twice",
    "twice",
    LONG_TEXT,
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in the given synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(
    rng: random.Random, text: str, new_words: Sequence[str]
) -> str:
    """Replace randomly chosen words in ``text`` with ``new_words``."""
    words = text.split()
    for index, word in zip(rng.sample(range(len(words)), len(new_words)), new_words):
        words[index] = word
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``; IDs default to a sequence starting at 0."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    )


def values_by_id(df: DataFrame, value_col: str, key_col: str = "doc_id") -> dict:
    """Collect a dict mapping ``key_col`` to ``value_col``."""
    return dict(df.select(key_col, value_col).collect())
