"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, whose
labelled rows are used to train the two classifiers. The first three stages filter rows and preserve
all input columns, regardless of their names. Every stage processes texts of any length without
truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tickerloom.llm import jobs
from tickerloom.llm.language import MIN_SCORE, identify_languages
from tickerloom.llm.minhash import drop_near_duplicates
from tickerloom.llm.packing import pack_pieces
from tickerloom.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from tickerloom.storage import scratch_path, scratch_scope, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages.

    Null texts and texts without letters are dropped. Duplicate rows are all kept or all dropped.
    """
    predictions_df = identify_languages(
        _nest_input_row(docs), jobs.train_language_model(spark, sf_dir)
    )
    return predictions_df.filter(col("lang_score") >= MIN_SCORE).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null text is scored as an empty string. Duplicate rows are all kept or all dropped.
    """
    scored_df = score_toxicity(
        _nest_input_row(docs), jobs.train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents match at 80% similarity over five-word shingles. At most one row is kept per duplicate
    ID. Rows with a null ID and texts without words are never matched.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's position and ``token_ids``.

    Null text is packed as an empty string, null IDs are preserved, and duplicate rows are packed
    separately. Columns other than the ID and text are ignored.
    """
    return pack_pieces(jobs.build_checksummed_pieces(docs)).select(
        *jobs.PIECE_COLUMNS, "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_copy),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each output for the next stage."""
    docs = jobs.read_corpus(spark, sf_dir)
    for stage_name, stage in STAGES:
        output_path = scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so scores cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
