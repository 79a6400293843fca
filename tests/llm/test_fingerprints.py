"""Tests for fingerprints against the published sampling formula and weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    values_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import to_sorted_tuples
from tickerloom.llm.fingerprints import fingerprint_texts, fingerprint_similarity

SPARK_HASH_SEED = 42


def reference_fingerprint(text, n_samples):
    """Compute a fingerprint with the published formula, evaluating every term for every sample."""
    term_counts = Counter(
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        for word in text.lower().split()
    )

    def draw_candidate(term, sample_index):
        bits = xxhash.xxh64_intdigest(
            (term ^ sample_index).to_bytes(8, "little"), SPARK_HASH_SEED
        )
        bit_fields = ((0, 12), (12, 28), (40, 12), (52, 12))
        u1, u2, u3, u4 = (
            ((bits >> offset) % 2**width + 0.5) / 2**width
            for offset, width in bit_fields
        )
        r, c = -math.log(u1 * u2), -math.log(u3 * u4)
        beta = -math.log(u1) / r
        level = math.floor(math.log(term_counts[term]) / r + beta)
        return c / math.exp(r * (level - beta + 1)), (term ^ level) % 4096

    return "".join(
        f"{min(draw_candidate(term, i) for term in term_counts)[1]:03x}"
        for i in range(n_samples)
    )


def test_fingerprints_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "one",
        "a a a a a a a B b",
        *(generate_text(rng, size) for size in (10, 100, 1000, 4000)),
    ]
    texts += [
        " ".join(map(str, range(300))),
        *(generate_text(rng, 40) for _ in range(60)),
    ]
    expected = {
        doc_id: reference_fingerprint(text, 64) for doc_id, text in enumerate(texts)
    }
    assert (
        values_by_id(
            fingerprint_texts(create_documents_df(spark, texts)), "fingerprint"
        )
        == expected
    )


def test_collision_rate_approximates_weighted_jaccard(spark):
    rng = random.Random(1)
    base = "big " * 60 + generate_text(rng, 100)
    texts = [
        base,
        base + " big" * 100,
        base[200:],
        f"{base} {base} {base}",
        generate_text(rng, 50, "cc"),
    ]
    fingerprints_df = fingerprint_texts(
        create_documents_df(spark, texts), n_samples=2048
    )
    base_fingerprint = lit(values_by_id(fingerprints_df, "fingerprint")[0])
    rates = values_by_id(
        fingerprints_df.withColumn(
            "rate", fingerprint_similarity("fingerprint", base_fingerprint)
        ),
        "rate",
    )
    for doc_id, text in enumerate(texts):
        base_counts = Counter(base.split())
        text_counts = Counter(text.split())
        assert rates[doc_id] == pytest.approx(
            (base_counts & text_counts).total() / (base_counts | text_counts).total(),
            abs=0.035,
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = create_documents_df(
        spark, EDGE_CASE_TEXTS, [None, 0, 1, 2, 2, 3, 4, 5, 5, 6]
    )
    docs_df = docs_df.withColumns(
        {"band": lit("key"), "term": lit(1), "fingerprint": lit("old")}
    )
    actual = to_sorted_tuples(fingerprint_texts(docs_df, ["doc_id", "band"]))
    assert [row[:2] for row in actual] == [
        (doc_id, "key") for doc_id in (None, 0, 1, 2, 2, 3, 4, 5, 6)
    ]
    fingerprints = [row[2] for row in actual]
    assert all(
        re.fullmatch("[0-9a-f]{192}", fingerprint) for fingerprint in fingerprints
    )
    assert len(set(fingerprints[:3])) == 1 and len(set(fingerprints)) == 7


def test_empty_input_null_fingerprint_and_invalid_sample_count(spark):
    assert not fingerprint_texts(create_documents_df(spark, [])).collect()
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit("abc"), lit(None).cast("string")))
        .first()[0]
        is None
    )
    with pytest.raises(ValueError, match="multiple"):
        fingerprint_texts(create_documents_df(spark, []), n_samples=10)


def test_plan_has_no_python_udfs(spark, corpus_dir, capsys):
    fingerprint_texts(spark.read.parquet(f"{corpus_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
