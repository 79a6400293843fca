"""Tests for histogram-based sequence packing against a greedy reference, and token round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, values_by_id, create_documents_df
from tests.support import sample_dir, to_sorted_tuples
from tickerloom.llm import jobs
from tickerloom.llm.packing import (
    split_into_pieces,
    assemble_sequences,
    pack_pieces,
    plan_patterns,
)


def reference_packing_fills(lengths, capacity):
    """Return the sorted sequence fill levels produced by worst-fit decreasing bin packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        if fills and min(fills) + length <= capacity:
            fills[fills.index(min(fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(packed_pieces):
    fills = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert sorted(fills) == list(range(len(fills)))
    return list(fills.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_plan_matches_worst_fit_decreasing(lengths):
    patterns = plan_patterns(Counter(lengths), 20)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == reference_packing_fills(lengths, 20)
    planned_lengths = [
        length
        for pattern in patterns
        for length, n in pattern.runs
        for _ in range(n * pattern.count)
    ]
    assert sorted(planned_lengths) == sorted(lengths)


def test_plan_size_is_bounded_for_billions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 256)
    assert len(plan_patterns(dict(enumerate(counts.tolist(), start=1)), 256)) <= 3 * 256


def test_documents_round_trip_through_packed_sequences(
    spark, vocabulary, library_tokenizer
):
    pieces_df = split_into_pieces(
        create_documents_df(spark, EDGE_CASE_TEXTS).withColumn("start", lit("x")),
        vocabulary,
        7,
        64,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("x"), "position": lit(1)}), 64
    )
    sequences = values_by_id(assemble_sequences(packed_df), "token_ids", "sequence_id")
    rows = packed_df.collect()
    restored = defaultdict(list)
    for piece in sorted(rows, key=lambda piece: piece.start):
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<i4")
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        doc_id: library_tokenizer.encode(text or "").ids + [7]
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert max(get_contiguous_fills(rows)) == 64


def test_duplicate_rows_share_sequences_regardless_of_partitioning(spark, vocabulary):
    pieces_df = split_into_pieces(
        create_documents_df(spark, ["a b"] * 60, [None, 1, 2] * 20), vocabulary, 0, 10
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert get_contiguous_fills(packed_df.collect()) == [9] * 20
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        pack_pieces(pieces_df.repartition(5), 10)
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, vocabulary):
    assert not pack_pieces(
        split_into_pieces(create_documents_df(spark, []), vocabulary, 0)
    ).collect()
    invalid_df = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(invalid_df, 10)


def test_packing_job_has_correct_checksums_and_low_padding(spark, library_tokenizer):
    texts = values_by_id(jobs.read_corpus(spark, sample_dir("sf0.01")), "text")
    tokens_by_doc = {
        doc_id: np.array(library_tokenizer.encode(text).ids + [0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, sample_dir("sf0.01")).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    fills = get_contiguous_fills(pieces)
    assert (
        sum(fills) == sum(map(len, tokens_by_doc.values())) > 0.98 * 1024 * len(fills)
    )
    assert max(fills) == 1024
