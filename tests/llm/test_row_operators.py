"""Tests that column-adding operators preserve all rows and other columns, whatever their values."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import to_sorted_tuples
from tickerloom.llm import texts
from tickerloom.llm.bpe import decode_tokens, encode_texts
from tickerloom.llm.language import identify_languages
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.toxicity import score_toxicity

ADDED_COLUMNS = {
    "licenses": ["license_sentences", "licenses", "license_category"],
    "language": ["lang_pred", "lang_score"],
    "toxicity": ["toxicity"],
    "tokens": ["token_ids", "decoded_text"],
}


@pytest.fixture(scope="module")
def operators(vocabulary, language_model, toxicity_model):
    return {
        "licenses": scan_licenses,
        "language": lambda df: identify_languages(df, language_model),
        "toxicity": lambda df: score_toxicity(df, toxicity_model),
        "tokens": lambda df: decode_tokens(encode_texts(df, vocabulary), vocabulary),
    }


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, operators, name):
    doc_ids = [None, None, 1, 1, 2, 3, 4, 5, 5, 6]
    colliding_columns = {
        column: lit("old") for column in [*ADDED_COLUMNS[name], "col", "a.b"]
    }
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS, doc_ids).withColumns(
        colliding_columns
    )
    result_df = operators[name](docs_df)
    assert result_df.columns == docs_df.columns
    passthrough_columns = ["doc_id", "text", "col", "`a.b`"]
    actual = to_sorted_tuples(
        result_df.select(*passthrough_columns, *ADDED_COLUMNS[name])
    )
    assert [row[:4] for row in actual] == to_sorted_tuples(
        docs_df.select(*passthrough_columns)
    )
    assert all(value not in (None, "old") for row in actual for value in row[4:])
    assert actual[-2] == actual[-3]


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_columns(spark, operators, name):
    result_df = operators[name](create_documents_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", *ADDED_COLUMNS[name]]
        and not result_df.collect()
    )


def test_slices_cover_all_rows_within_byte_limit(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    values = pa.array(["aaaa", None, "bbbbbbb", "c" * 30, "", "d"])
    assert list(texts.iter_slices(values)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_split_words_handles_sliced_array():
    words = texts.split_words(pa.array(["skipped", " a  b\n", "", "b"])[1:])
    assert words.distinct.take(words.indices).to_pylist() == ["a", "b", "b"]
    assert words.offsets.tolist() == [0, 2, 2, 3]
