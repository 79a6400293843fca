"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language in a single pass. The model is a (languages, buckets)
matrix of log-probabilities. Its size is independent of the corpus, and it is broadcast for scoring.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tickerloom.llm.texts import (
    sizes_to_offsets,
    segment_sums,
    iter_slices,
    text_or_empty,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 3
BUCKET_BITS = 18
# Zero-weight sentinel bucket for n-grams that cross a text boundary.
NO_NGRAM = 1 << BUCKET_BITS
# Caps the model matrix at 256 MB.
MAX_LANGUAGES = 256
GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)
# Naive Bayes is overconfident on long texts, even for an equal mix of two languages. To calibrate
# the score, the mean log-likelihood is weighted as at most this many independent characters.
EVIDENCE_CHARACTERS = 100
MIN_SCORE = 0.6


@dataclass(frozen=True)
class LanguageModel:
    """Log-priors and per-bucket log-probabilities for the sorted ``languages``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Raises ``ValueError`` if there are over ``MAX_LANGUAGES`` labels.
    """
    labelled_docs = labelled_docs.filter(col("lang").isNotNull())
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    totals = (
        labelled_docs.select(
            text_or_empty().alias("text"), language_index.alias("language")
        )
        .mapInArrow(_count_ngrams, "language long, bucket long, count long")
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), NO_NGRAM + 1), np.float32)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    # Ignore n-grams unseen in every language; smoothing them would favour the rarest language.
    seen = counts.any(axis=0)
    for row in counts:
        smoothed = row[seen] + np.float64(smoothing)
        row[seen] = np.log(smoothed / smoothed.sum())
    n_texts = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(languages, np.log(n_texts / n_texts.sum()), counts)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full ``text``, and its ``lang_score``.

    The score is a probability. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. Ties are broken alphabetically. Each input row
    produces one output row, so duplicates are preserved and empty input returns no rows. Existing
    columns with either output name are overwritten; all other columns pass through unread.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        if not len(log_priors):
            return [labels.repeat(len(texts)), np.zeros(len(texts))]
        symbols, offsets = _encode_symbols(texts)
        posteriors = _compute_posteriors(
            symbols, offsets, log_priors, broadcast_log_probs.value
        )
        has_letters = np.diff(offsets) > 1
        label_indices = np.where(
            has_letters, posteriors.argmax(axis=0), len(log_priors)
        )
        return [labels[label_indices], has_letters * posteriors.max(axis=0)]

    return with_computed_columns(
        documents, predict_batch, "lang_pred string, lang_score double", text_or_empty()
    )


def _compute_posteriors(
    symbols: np.ndarray,
    offsets: np.ndarray,
    log_priors: np.ndarray,
    log_probs: np.ndarray,
) -> np.ndarray:
    """Return (languages, texts) posteriors, treating buckets and offsets as a CSR count matrix."""
    log_likelihoods = np.zeros((len(log_probs), len(offsets) - 1))
    for buckets in _hash_ngrams(symbols, offsets):
        log_likelihoods += [
            segment_sums(row.take(buckets), offsets) for row in log_probs
        ]
    weight = np.minimum(1, EVIDENCE_CHARACTERS / np.diff(offsets)) / MAX_NGRAM_ORDER
    log_joint = weight * (log_likelihoods + log_priors[:, None])
    odds = np.exp(log_joint - log_joint.max(axis=0))
    return odds / odds.sum(axis=0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language and bucket within one partition."""
    counts = defaultdict(lambda: np.zeros(NO_NGRAM + 1, np.int64))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_slices(texts):
                for buckets in _hash_ngrams(*_encode_symbols(texts[chunk])):
                    counts[language] += np.bincount(buckets, minlength=NO_NGRAM + 1)
    for language, row in counts.items():
        nonzero_buckets = np.flatnonzero(row[:NO_NGRAM])
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero_buckets), language),
                "bucket": nonzero_buckets,
                "count": row[nonzero_buckets],
            }
        )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with one zero at each word boundary, and offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets([len(text) for text in padded])
    alphabet = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_table[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, alphabet)
    ]
    symbols = lowercase_table.take(code_points)
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    keep_mask[offsets[:-1]] = True
    return symbols[keep_mask], sizes_to_offsets(
        segment_sums(keep_mask, offsets, np.int64)
    )


def _hash_ngrams(symbols: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each position."""
    hashes = np.zeros(len(symbols), np.uint32)
    for shift in range(min(MAX_NGRAM_ORDER, len(symbols))):
        hashes[: len(symbols) - shift] ^= symbols[shift:] + np.uint32(1)
        hashes *= GOLDEN_MULTIPLIER
        buckets = (hashes >> (32 - BUCKET_BITS)).astype(np.intp)
        buckets[(offsets[1:, None] - np.arange(1, shift + 1)).clip(0)] = NO_NGRAM
        yield buckets
