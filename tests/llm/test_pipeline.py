"""Tests for the corpus pipeline on synthetic documents with known filter outcomes."""

import random

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.made_up_corpus import TOXIC_WORDS, create_documents_df, generate_text
from tests.support import to_sorted_tuples
from tickerloom.llm import jobs
from tickerloom.storage import materialize


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    rng = random.Random(9)
    clean_text = generate_text(rng, 90)
    long_text = generate_text(rng, 30_000, "bb")
    toxic_text = f"{generate_text(rng, 40)} {' '.join(TOXIC_WORDS)}"
    texts = [
        clean_text,
        clean_text,
        f"{clean_text} kalo",
        toxic_text,
        None,
        "",
        "12 34",
        long_text,
        generate_text(rng, 30, "cc"),
    ]
    docs_df = create_documents_df(spark, texts, [1, 1, 2, 3, 4, 5, 6, 7, None])
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("lang_score", "toxicity", "document", "length")}
    )
    columns, ids_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == columns and set(
            to_sorted_tuples(docs_df.select(*columns[2:]))
        ) == {("own",) * 4}
        ids_per_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs_df.select("doc_id"))]
        )
    assert ids_per_stage == [[None, 1, 1, 2, 3, 7], [None, 1, 1, 2, 7], [None, 1, 7]]
    pieces = corpus_pipeline.pack(spark, docs_df, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == {None, 1, 7}
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)


def test_duplicate_rows_are_packed_at_distinct_positions(spark, corpus_dir):
    docs_df = create_documents_df(
        spark, ["one two three", "one two three", None], [1, 1, None]
    )
    pieces = corpus_pipeline.pack(spark, docs_df, corpus_dir).collect()
    first, second = (piece for piece in pieces if piece.doc_id == 1)
    assert first.token_ids == second.token_ids
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 3
    assert [piece.length for piece in pieces if piece.doc_id is None] == [1]


def test_empty_corpus_returns_no_pieces(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_corpus(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
