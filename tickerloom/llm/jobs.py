"""Spark jobs that read their input Parquet tables from a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, length, transform

from tickerloom.llm.bpe import ID_BYTES, Vocabulary, decode_tokens, encode_texts
from tickerloom.llm.collocations import top_collocations
from tickerloom.llm.jaccard_join import find_similar_groups
from tickerloom.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.minhash import MinHash, find_near_duplicate_groups
from tickerloom.llm.packing import split_into_pieces, pack_pieces
from tickerloom.llm.search import is_valid_vector, top_inner_products
from tickerloom.llm.spelling import group_spellings, extract_words
from tickerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tickerloom.llm.wrappers import extract_main_text
from tickerloom.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
QUANTISATION_STEPS = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
STRICT_DEDUP_CONFIG = MinHash(percent=85)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set used for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language classifier on the labelled documents outside the holdout set."""
    return fit_language_model(read_corpus(spark, data_dir).filter(~is_held_out()))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the ``labels`` rows outside the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_corpus(spark, data_dir), labels)


def build_checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into token pieces, with an ``ids_crc32`` checksum for loaders to verify."""
    pieces = split_into_pieces(
        documents, load_default_vocabulary(tokenizer_dir), END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, to determine training eligibility."""
    scanned = scan_licenses(read_corpus(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th embedding, as ground truth for an ANN index.

    Components are quantised by flooring to 1/256 steps, so scores are integers and ties are well
    defined.
    """
    quantised = transform(
        "embedding", lambda x: floor(QUANTISATION_STEPS * x.cast("double"))
    )
    valid_embeddings = read_corpus(spark, data_dir, "embeddings").filter(
        is_valid_vector()
    )
    vectors = valid_embeddings.select("vec_id", quantised.alias("embedding"))
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    return score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each raw web page, removing site templates, ads and comments."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    return identify_languages(
        read_corpus(spark, data_dir), train_language_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return their positions."""
    pieces = build_checksummed_pieces(read_corpus(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids")).select(*PIECE_COLUMNS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% shingle similarity and pick one document to keep per group."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), STRICT_DEDUP_CONFIG
    ).drop("n_rows")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = encode_texts(read_corpus(spark, data_dir), vocabulary, packed=True)
    return decode_tokens(encoded, vocabulary).selectExpr(
        "doc_id",
        f"length(token_ids) div {ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, to surface names, idioms and boilerplate."""
    return top_collocations(read_corpus(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word trigrams have an exact Jaccard similarity of at least 90%."""
    return find_similar_groups(read_corpus(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to its likely canonical spelling, a far more frequent variant."""
    return group_spellings(extract_words(read_corpus(spark, data_dir)))
