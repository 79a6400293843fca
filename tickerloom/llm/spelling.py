"""Group the spelling variants of a vocabulary using search schemes over bidirectional FM-indexes.

A single edit leaves one half of a word unchanged, so each word runs two searches: one half must
match exactly while the other may contain one error. Each search is routed to the shard holding all
words that share its exact half, so no task needs the whole vocabulary and no search spans shards.
If too many words share a half, the span that may contain the error is bisected until they fit.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from tickerloom.llm.fm_index import WordIndex
from tickerloom.llm.texts import text_or_empty
from tickerloom.operators.joins import join_salted
from tickerloom.operators.shape import union_all
from tickerloom.storage import materialize, scratch_path, scratch_scope, write_table

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
NEAR_WORDS_SCHEMA = "word string, n_near long, best string, best_n long"


@dataclass(frozen=True)
class SpellingConfig:
    """Vocabulary filters, and the minimum frequency ratio of a preferred form to its variant.

    ``shard_letters`` is the approximate number of characters per index. It never affects results.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5
    shard_letters: int = 200_000

    def __post_init__(self) -> None:
        if self.dominance < 2 or self.min_length < 1:
            raise ValueError(
                "a form must outnumber its variants, and a word must have a letter"
            )


def extract_words(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of Latin-1 letters in ``text``, lowercasing A-Z.

    Texts are never truncated; null or empty texts yield no rows. Null ids are preserved, duplicate
    rows are not deduplicated, and other columns are ignored.
    """
    raw_words = explode(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("run")
    is_ascii = octet_length("run") == length("run")
    lowercased = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return documents.select("doc_id", raw_words).select(
        "doc_id", lowercased.alias("word")
    )


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word``.

    Each input row is one occurrence, so ``n`` includes duplicate rows. Words of any length are
    neighbors if their Levenshtein distance in code points is 1. ``form`` is the most frequent
    neighbor, with ties broken by code point order, or null if it is below the dominance ratio.
    ``root`` is the last word in the chain of forms. Null, short and rare words are excluded, empty
    input yields no rows, and other columns are ignored.
    """
    spark = occurrences.sparkSession
    output_path = scratch_path(spark, "spellings")
    with scratch_scope(spark):
        # A predicate on the word alone would be pushed down and evaluated for every occurrence.
        is_eligible = (
            f"IF(n >= {config.min_count}, length(word), 0) >= {config.min_length}"
        )
        by_word = occurrences.groupBy(text_or_empty("word").alias("word"))
        vocabulary = materialize(by_word.agg(count("*").alias("n")).filter(is_eligible))
        neighbors = _find_near_words(vocabulary, config)
        is_dominant = expr(f"best_n >= {config.dominance}BD * n")
        word_forms = materialize(
            vocabulary.join(neighbors, "word", "left").select(
                "word",
                when(is_dominant, col("best")).alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(is_dominant, col("best_n")).alias("form_n"),
            )
        )
        result = word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
        return write_table(result, output_path)


def _find_near_words(vocabulary: DataFrame, config: SpellingConfig) -> DataFrame:
    """Return the neighbor count and the most frequent neighbor of each word that has any."""
    sort_key = struct(-col("best_n"), "best")
    return (
        _assign_shards(vocabulary, config)
        .groupBy("shard")
        .applyInArrow(_search_shard, NEAR_WORDS_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            min_by("best", sort_key).alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _assign_shards(vocabulary: DataFrame, config: SpellingConfig) -> DataFrame:
    """Assign each word to shards, once per blocking key under which a search could match it.

    The blocking key, ``kind``, hashes the query word's length, a span from ``start`` to ``stop``,
    and the text outside that span. For a one-position span, the alphabet bounds the bucket size.
    """
    query_lengths = (
        f"sequence(greatest(length(word) - 1, {config.min_length}), length(word) + 1)"
    )
    pending = vocabulary.selectExpr(
        "*", f"explode({query_lengths}) AS searching_length"
    ).selectExpr("*", "0 AS start", "searching_length + 1 AS stop")
    needs_split = expr(
        f"n_letters > {config.shard_letters} AND n_rows > 2 AND can_split"
    )
    assigned_dfs, n_letters = [], 0
    while True:
        entries = _explode_half_spans(pending)
        bucket_stats = materialize(
            entries.groupBy("kind")
            .agg(
                count("*").alias("n_rows"),
                F.sum(length("word")).alias("n_letters"),
                bool_or("searches").alias("is_searched"),
                expr("bool_or(stop - start > 1) AS can_split"),
            )
            .filter("is_searched AND n_rows > 1")
            .select("kind", "n_rows", "n_letters", needs_split.alias("is_crowded"))
        )
        letter_counts = dict(
            bucket_stats.groupBy("is_crowded").sum("n_letters").collect()
        )
        entries_with_stats = join_salted(
            entries, bucket_stats.drop("n_letters"), ["kind"], spread=["word"]
        )
        assigned_dfs.append(entries_with_stats.filter("NOT is_crowded"))
        n_letters += letter_counts.get(False, 0)
        if True not in letter_counts:
            break
        pending = materialize(
            entries_with_stats.filter("is_crowded").select(*pending.columns)
        )
    shard = pmod("kind", lit(max(1, math.ceil(n_letters / config.shard_letters))))
    return union_all(assigned_dfs).select(
        shard.alias("shard"), "word", "n", "searches", "start", "stop"
    )


def _explode_half_spans(entries: DataFrame) -> DataFrame:
    midpoint = "int((start + stop) div 2)"
    halves = (
        f"array(named_struct('start', start, 'stop', {midpoint}),"
        f" named_struct('start', {midpoint}, 'stop', stop))"
    )
    prefix_and_suffix = "left(word, start), right(word, searching_length - stop)"
    return entries.selectExpr(
        "word", "n", "searching_length", f"inline({halves})"
    ).selectExpr(
        "*",
        "searching_length = length(word) AS searches",
        f"xxhash64(searching_length, start, stop, {prefix_and_suffix}) AS kind",
    )


def _search_shard(entries: pa.Table) -> pa.Table:
    vocabulary = (
        entries.group_by(["word", "n"], use_threads=False).aggregate([]).sort_by("word")
    )
    words = vocabulary["word"].combine_chunks()
    counts = vocabulary["n"].to_numpy()
    searches = entries.filter(entries["searches"])
    query_ids = pc.index_in(searches["word"], words).to_numpy()
    spans = (searches[name].to_numpy() for name in ("start", "stop"))
    search_idx, neighbor_ids = WordIndex(words.to_pylist()).one_edit_away(
        query_ids, *spans
    )

    order = np.lexsort((neighbor_ids, -counts[neighbor_ids]))
    ordered_query_ids = query_ids[search_idx[order]]
    matched_ids, first_idx, n_near = np.unique(
        ordered_query_ids, return_index=True, return_counts=True
    )
    best_ids = neighbor_ids[order][first_idx]
    columns = [words.take(matched_ids), n_near, words.take(best_ids), counts[best_ids]]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each word that has a form.

    Each iteration propagates a form's root to its variants. Counts grow geometrically along a
    chain, so chains are short. Only a form's neighbors can share it, so the join has no hot keys.
    """
    roots = word_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form", "form AS root"
    )
    while True:
        parent_roots = roots.selectExpr("word AS form", "root AS further")
        roots = materialize(
            roots.join(parent_roots, "form", "left").selectExpr(
                "word",
                "form",
                "coalesce(further, root) AS root",
                "further != root AS moved",
            )
        )
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
