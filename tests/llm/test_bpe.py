"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, values_by_id, create_documents_df
from tests.support import sample_dir, to_sorted_tuples
from tickerloom.llm import jobs
from tickerloom.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tickerloom.llm.texts import to_byte_buffer

EDGE_CASE_FRAGMENTS = [
    *"' \n\t\xa0　\x85\x1caé1²!漢😀st",
    "'s",
    "'ll",
    "re",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def encode_to_ids(vocabulary, texts):
    return [
        np.frombuffer(ids, "<i4").tolist()
        for ids in vocabulary.encode(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=20))
def test_batch_encoding_matches_reference(vocabulary, library_tokenizer, texts):
    assert encode_to_ids(vocabulary, texts) == [
        library_tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", " ", "=", "thean", "0123456789", "\n", "é"])
def test_long_fragments_without_split_points_match_reference(
    vocabulary, library_tokenizer, unit
):
    texts = [unit * repeats for repeats in (127, 128, 129, 2001)]
    assert encode_to_ids(vocabulary, texts) == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_splits_word_at_byte_pair_absent_from_all_tokens(vocabulary):
    assert not any(b"qZ" in token for token in vocabulary.spellings.to_pylist())
    assert vocabulary.cut_points(
        *to_byte_buffer(pa.array(["seqZone seq"]))
    ).tolist() == [0, 3, 7, 11]


def test_special_token_does_not_span_two_texts(vocabulary):
    prefix_ids, suffix_ids, full_ids = encode_to_ids(
        vocabulary, ["<|endof", "text|>", "<|endoftext|>"]
    )
    assert full_ids == [50256] and 50256 not in prefix_ids + suffix_ids


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, vocabulary, packed):
    encoded_df = encode_texts(
        create_documents_df(spark, EDGE_CASE_TEXTS), vocabulary, packed
    )
    decoded = values_by_id(decode_tokens(encoded_df, vocabulary), "decoded_text")
    assert decoded == dict(enumerate(text or "" for text in EDGE_CASE_TEXTS))


def test_decoding_invalid_and_unknown_ids_matches_reference(
    spark, vocabulary, library_tokenizer
):
    token_id_lists = [
        *np.random.default_rng(0).integers(90, 260, (50, 6)).tolist(),
        [64, 99_999, 50256],
        [],
    ]
    rows = [*enumerate(token_id_lists), (-1, None), (-2, [None, -5, 64])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    expected = {
        doc_id: library_tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(token_id_lists)
    }
    assert values_by_id(
        decode_tokens(encoded_df, vocabulary), "decoded_text"
    ) == expected | {-1: "", -2: "a"}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_job_matches_reference(spark, library_tokenizer):
    expected = []
    for doc_id, text in sorted(
        values_by_id(jobs.read_corpus(spark, sample_dir("sf0.001")), "text").items()
    ):
        ids = np.array(library_tokenizer.encode(text).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert (
        to_sorted_tuples(jobs.token_round_trip(spark, sample_dir("sf0.001")))
        == expected
    )
