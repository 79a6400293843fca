"""Count phrases in a corpus: all words and word pairs, or only those around given phrases.

A-Z are lower-cased. Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into
words at spaces and tabs. A phrase is a run of words within one piece, written with single spaces.
Phrases are counted by their text. Hashes only choose which ones to count, so a collision can add a
row but never falsify one.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from tickerloom.llm.shingles import splitmix64_mix
from tickerloom.llm.texts import (
    from_byte_buffer,
    to_byte_buffer,
    iter_slices,
    split_words,
)
from tickerloom.storage import materialize

# Under this phrase a language's words are counted all together.
ANY_WORD = ""
# Why a run of words is looked for: to count it, or to count the phrases that are one word longer.
COUNTED, GROWN = 1, 2
# The arrays made of a slice of text are some thirty times its size.
SLICE_BYTES = 2 << 20

_BREAKS_AS_NEWLINES = np.frombuffer(
    bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9), np.uint8
)


class _TokenizedSegments:
    """The words of some texts of one language, laid end to end."""

    def __init__(self, lang: str, texts: pa.Array) -> None:
        data, offsets = to_byte_buffer(pc.ascii_lower(texts))
        lines = from_byte_buffer(_BREAKS_AS_NEWLINES.take(data), offsets).view(
            pa.string()
        )
        self.lang = lang
        self._words = split_words(pc.split_pattern(lines, "\n").flatten())
        ends = np.repeat(self._words.offsets[1:], np.diff(self._words.offsets))
        # For each word, how many words its piece has from there on.
        self.room = ends - np.arange(len(ends))

    def keys(self, max_words: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each length from one word up, a hash of the run that starts at each word."""
        spelled = self._words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64)[
            self._words.indices
        ]
        keys = np.full(
            len(hashes), xxhash.xxh3_64_intdigest(self.lang.encode()), np.uint64
        )
        for length in range(1, max_words + 1):
            keys = splitmix64_mix(keys) + np.roll(hashes, 1 - length)
            yield length, keys.view(np.int64)

    def counts(self, starts: np.ndarray, length: int) -> pa.RecordBatch:
        """How often each phrase of that length begins at the marked words."""
        places = np.flatnonzero(starts & (self.room >= length))
        distinct, indices, _ = self._words
        words = [distinct.take(indices[places + at]) for at in range(length)]
        return self.rows(
            *pc.binary_join_element_wise(*words, " ").value_counts().flatten()
        )

    def rows(self, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        """The phrases with their counts and language."""
        columns = [pa.repeat(self.lang, len(phrases)), phrases, counts]
        return pa.record_batch(columns, ["lang", "phrase", "a"])


def count_unigrams_and_bigrams(texts: DataFrame, min_count: int) -> DataFrame:
    """The frequent words and word pairs of ``lang`` and ``text``, and ``ANY_WORD``.

    The result is a stored table of ``lang``, ``phrase`` and its count ``a``.
    """
    return _count_frequent_phrases(texts, _emit_unigram_bigram_counts, min_count)


def count_around(
    texts: DataFrame, phrases: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """The same table for the phrases' endings, and for the phrases with one more word at an end.

    The caller bounds the number of ``phrases``: nine bytes for each of their words are broadcast.
    """
    wanted = (
        phrases.select("lang", col("phrase").alias("text"))
        .mapInArrow(
            _map_per_language(partial(_emit_phrase_roles, max_words=max_words)),
            "key long, role byte",
        )
        .groupBy("key")
        .agg(bit_or("role").alias("role"))
        .toArrow()
    )
    context = texts.sparkSession.sparkContext
    roles = context.broadcast(
        pd.Series(wanted["role"].to_numpy(), wanted["key"].to_numpy())
    )
    try:
        return _count_frequent_phrases(
            texts,
            partial(_count_phrase_extensions, roles=roles, max_words=max_words),
            min_count,
        )
    finally:
        roles.unpersist()


def _count_frequent_phrases(
    texts: DataFrame, count: Callable, min_count: int
) -> DataFrame:
    return materialize(
        texts.mapInArrow(_map_per_language(count), "lang string, phrase string, a long")
        .groupBy("lang", "phrase")
        .agg(F.sum("a").alias("a"))
        .where(col("a") >= min_count)
    )


def _map_per_language(
    compute: Callable[[_TokenizedSegments], Iterator[pa.RecordBatch]],
) -> Callable:
    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[part] for part in iter_slices(batch["text"], SLICE_BYTES)
            ):
                for lang in rows["lang"].unique():
                    texts = rows["text"].filter(pc.equal(rows["lang"], lang))
                    yield from compute(_TokenizedSegments(lang.as_py(), texts))

    return over_batches


def _emit_unigram_bigram_counts(pieces: _TokenizedSegments) -> Iterator[pa.RecordBatch]:
    yield pieces.rows(pa.array([ANY_WORD]), pa.array([len(pieces.room)]))
    for length in (1, 2):
        yield pieces.counts(pieces.room > 0, length)


def _emit_phrase_roles(
    phrases: _TokenizedSegments, max_words: int
) -> Iterator[pa.RecordBatch]:
    roles = np.where(np.roll(phrases.room, 1) == 1, GROWN, COUNTED).astype(np.int8)
    for length, keys in phrases.keys(max_words - 1):
        to_the_end = phrases.room == length
        yield pa.record_batch({"key": keys[to_the_end], "role": roles[to_the_end]})


def _count_phrase_extensions(
    pieces: _TokenizedSegments, roles: Broadcast, max_words: int
) -> Iterator[pa.RecordBatch]:
    holds_grown = np.zeros(len(pieces.room), bool)
    for length, keys in pieces.keys(max_words - 1):
        found = roles.value.reindex(keys, fill_value=0).to_numpy()
        yield pieces.counts(holds_grown | (found & COUNTED > 0), length)
        holds_grown = (found | np.roll(found, -1)) & GROWN > 0
    yield pieces.counts(holds_grown, max_words)
