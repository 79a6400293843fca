"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

There is no built-in word list. The lexicon is learned from the labelled texts, so it reflects their
languages and their definition of abuse.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.boosted_trees import CalibratedTrees
from tickerloom.llm.shingles import compute_shingle_sets
from tickerloom.llm.texts import (
    iter_slices,
    split_words,
    text_or_empty,
    with_computed_columns,
)
from tickerloom.llm.toxicity_features import (
    ABUSE_FEATURES,
    FEATURES,
    Lexicon,
    build_feature_matrix,
    normalize_words,
    expand_terms,
)
from tickerloom.operators.joins import join_salted
from tickerloom.operators.sampling import sample_exact
from tickerloom.storage import materialize, scratch_scope

MAX_TRAINING_ROWS = 40_000
TOXICITY_THRESHOLD = 0.3
# Pseudo-count that smooths each term's toxic rate towards the overall base rate.
PRIOR_VOTES = 2
# Minimum log-likelihood ratio for a lexicon term, which bounds its p-value by exp(-threshold).
MIN_SIGNIFICANCE = 5.0
# Size of the bottom-k shingle sketch. Texts sharing half of their sketches are near-duplicates.
SKETCH_SHINGLES = 64
FAMILY_KEYS = ("family", "toxic")
EXAMPLE_KEYS = (*FAMILY_KEYS, "variant")
TERM_COUNT_COLUMNS = ("toxic_votes", "clean_votes", "toxic_texts", "clean_texts")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and tree ensemble, or just the base rate ``toxic_share`` if one class was seen."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: CalibratedTrees | None = None

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        if self.trees is None:
            return np.full(len(texts), self.toxic_share)
        return self.trees.chances(build_feature_matrix(texts, self.lexicon))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` is labelled 0 or 1 in ``labels.toxic``.

    Uses a uniform sample of at most ``max_rows`` labels. The sample's features and significantly
    toxic terms are collected to the driver; texts never are. Other label values and null ids are
    ignored, and an id with conflicting labels is treated as toxic. With a single class the model
    always predicts that class, and with no labels it predicts 0.
    """
    with scratch_scope(documents.sparkSession):
        examples = _sample_training_examples(documents, labels, max_rows, seed)
        base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
        if base_rate in (0.0, 1.0):
            return ToxicityModel(base_rate)
        lexicon = _learn_lexicon(examples, base_rate)

        def extract_features(texts: pa.Array, toxic: pa.Array) -> np.ndarray:
            return build_feature_matrix(texts, lexicon, toxic.to_numpy()).T

        schema = ", ".join(f"{name} double" for name in FEATURES)
        features_df = with_computed_columns(
            examples, extract_features, schema, "text", "toxic"
        ).drop("text")
        table = features_df.toArrow().sort_by(
            [(name, "ascending") for name in EXAMPLE_KEYS]
        )
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    monotone_increasing = np.isin(FEATURES, ABUSE_FEATURES)
    trees = CalibratedTrees.fit(
        feature_matrix, table["toxic"].to_numpy(), monotone_increasing
    )
    return ToxicityModel(base_rate, lexicon, trees)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the full, untruncated ``text`` is toxic.

    Null texts are scored as empty strings, and identical texts get identical scores. Each input row
    yields one output row, so duplicates are preserved and empty input stays empty. An existing
    ``toxicity`` column is replaced; all other columns pass through unread.
    """
    return with_computed_columns(
        documents,
        lambda texts: [model.chances(texts)],
        "toxicity double",
        text_or_empty(),
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample labelled texts and remove near-duplicates that have the same label.

    Otherwise, copies of one toxic text would put all its rare words into the lexicon. Texts are
    bucketed by minimum shingle hash (``family``), and only those similar to the bucket's
    representative are merged with it. Texts are materialized once and never shuffled, and no
    broadcast exceeds ``max_rows`` rows.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    sample = sample_exact(materialize(valid_labels), ["doc_id"], max_rows, seed)
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("text", text_or_empty())
    )
    sketched = with_computed_columns(
        texts, _compute_sketches, "family binary, sketch array<long>", "text"
    )
    id_columns = {"version": xxhash64("text"), "row_no": monotonically_increasing_id()}
    candidates = materialize(sketched.withColumns(id_columns))
    representatives = materialize(_select_representatives(candidates.drop("text")))
    return candidates.join(broadcast(representatives), "row_no").select(
        *EXAMPLE_KEYS, "text"
    )


def _compute_sketches(texts: pa.Array) -> list[pa.Array]:
    sketches = [
        shingles[:SKETCH_SHINGLES].view(np.int64)
        for shingles in compute_shingle_sets(texts)
    ]
    return [
        pa.array([sketch[:1].tobytes() for sketch in sketches]),
        pa.array(sketches, pa.list_(pa.int64())),
    ]


def _select_representatives(sketches: DataFrame) -> DataFrame:
    """Return the ``row_no`` and ``variant`` of each example that remains after deduplication.

    The row with the greatest text hash represents its id or family. Representatives are found by
    partial aggregation and joined back with salting, so large families do not cause skew.
    """
    sort_key = struct("version", "row_no")
    max_row_no = max_by("row_no", sort_key).alias("row_no")
    unique_docs = sketches.join(
        broadcast(sketches.groupBy("doc_id").agg(max_row_no)), "row_no", "semi"
    )
    representatives = unique_docs.groupBy(*FAMILY_KEYS).agg(
        F.count("*").alias("n_rows"), max_by("sketch", sort_key).alias("head")
    )
    is_near_duplicate = (
        "2 * size(array_intersect(sketch, head)) >= greatest(size(sketch), size(head))"
    )
    return (
        join_salted(unique_docs, representatives, FAMILY_KEYS, spread=["row_no"])
        .withColumn("variant", expr(f"IF({is_near_duplicate}, 0, version)"))
        .groupBy(*EXAMPLE_KEYS)
        .agg(max_row_no)
        .select("row_no", "variant")
    )


def _learn_lexicon(examples: DataFrame, base_rate: float) -> Lexicon:
    """Learn term strengths, counting one vote per text and distinct word that has the term.

    Many inflections in a few toxic texts can therefore establish a stem, while repeating a word has
    no effect. Leave-one-out counts subtract the mean votes per text of the held-out text's class.
    """
    toxic_votes = col("toxic_votes")
    clean_votes = col("clean_votes")
    count_variants = [
        (toxic_votes, clean_votes - clean_votes / greatest("clean_texts", lit(1))),
        (toxic_votes - toxic_votes / greatest("toxic_texts", lit(1)), clean_votes),
        (toxic_votes, clean_votes),
    ]
    schema = ", ".join(
        ["term string", *(f"{name} long" for name in TERM_COUNT_COLUMNS)]
    )
    lexicon_table = (
        examples.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in TERM_COUNT_COLUMNS))
        .filter("toxic_texts > 1")
        .withColumn(
            "strengths",
            array(*(_term_strength(*counts, base_rate) for counts in count_variants)),
        )
        .filter(array_max("strengths") > 0)
        .toArrow()
        .sort_by("term")
    )
    strengths = lexicon_table["strengths"].combine_chunks().flatten().to_numpy()
    return Lexicon(
        lexicon_table["term"].combine_chunks(),
        strengths.reshape(-1, len(count_variants)).T,
    )


def _term_strength(
    toxic_votes: Column, clean_votes: Column, base_rate: float
) -> Column:
    """Return a term's increase in toxicity log-odds, or 0 unless significant and majority toxic."""
    clean_votes = greatest(clean_votes, lit(0))

    def weighted_log_ratio(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic_votes + clean_votes) / expected_rate)
        ).otherwise(0)

    significance = weighted_log_ratio(toxic_votes, base_rate) + weighted_log_ratio(
        clean_votes, 1 - base_rate
    )
    lift = log(
        (toxic_votes / base_rate + PRIOR_VOTES)
        / (clean_votes / (1 - base_rate) + PRIOR_VOTES)
    )
    return when(
        (toxic_votes > clean_votes) & (lift > 0) & (significance >= MIN_SIGNIFICANCE),
        lift,
    ).otherwise(0.0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``TERM_COUNT_COLUMNS`` per term for each slice of texts."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words, is_toxic = split_words(chunk["text"]), chunk["toxic"].to_numpy() == 1
        normalized = normalize_words(words.distinct)[0].dictionary_encode()
        text_ids = np.repeat(np.arange(len(chunk)), np.diff(words.offsets))
        pair_text_ids, pair_word_ids = _distinct_pairs(
            text_ids, normalized.indices.to_numpy()[words.indices]
        )
        for form in expand_terms(normalized.dictionary):
            terms = form.dictionary_encode("encode")
            votes = (pair_text_ids, terms.indices.to_numpy()[pair_word_ids])
            counts = [
                np.bincount(
                    term_idx[class_mask[text_idx]], minlength=len(terms.dictionary)
                )
                for text_idx, term_idx in (votes, _distinct_pairs(*votes))
                for class_mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [terms.dictionary, *counts], ["term", *TERM_COUNT_COLUMNS]
            ).drop_null()


def _distinct_pairs(
    text_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.sort(text_ids << 32 | item_ids)
    return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 1 << 32)
