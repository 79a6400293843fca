"""Mine the top collocations per language using best-first branch and bound.

Phrases form a prefix tree in which each child appends one word. If a phrase occurs ``a`` times and
its first word occurs ``f`` times, ``2a / (f + a)`` is an upper bound on its score and those of all
its descendants: no descendant occurs more often, and a suffix is at least as frequent as its phrase.

The priority queue is a table of open (unscored) phrases ordered by that bound. Each iteration takes
the head of the queue as the frontier and scans the corpus once, counting only what is needed to
score those phrases and generate their children. An open phrase and its subtree are pruned once
enough scored phrases in the same language strictly outrank its bound. When no open phrases remain,
the ranking is exact, including ties.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
)

from tickerloom.llm.phrase_counts import (
    ANY_WORD,
    count_around,
    count_unigrams_and_bigrams,
)
from tickerloom.llm.texts import text_or_empty
from tickerloom.operators.joins import join_salted, join_stored_summary
from tickerloom.operators.ordering import number_rows
from tickerloom.storage import materialize, scratch_path, scratch_scope, write_table

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
PHRASE_KEYS = ["lang", "phrase"]


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate filters, per-language result limit and frontier sizing for collocation mining.

    A phrase is subsumed, and dropped, if a longer candidate contains it and has at least
    ``absorbed_percent`` percent of its count. Each language's frontier grows by a factor of
    ``widening`` per iteration, and the combined frontier is capped at ``max_frontier`` phrases.
    These last two settings affect the number of scans but never the result.
    """

    top: int = 2_000
    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    widening: int = 8
    max_frontier: int = 1_000_000

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.top, self.widening, self.max_frontier) < 1:
            raise ValueError(
                "a phrase has two words or more, and every size is at least 1"
            )


def top_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the highest-scoring phrases for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    ``a`` is the phrase count, including overlaps, and ``n`` is the language's total word count.
    ``score`` is the Dice coefficient ``2a / (l + r)`` in integer millionths at the phrase's
    lowest-scoring split, whose parts occur ``l`` and ``r`` times. If splits tie, the first is used.
    Ties between phrases are broken by ``a``, then by byte order.

    Texts are never truncated and rows are not deduplicated. A null ``text`` is treated as empty and
    a null ``lang`` as ``und``. Empty input gives no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = documents.select(lang.alias("lang"), text_or_empty().alias("text"))
    output_path = scratch_path(spark, "collocations")
    with scratch_scope(spark):
        initial_counts = count_unigrams_and_bigrams(texts, config.min_count)
        totals = initial_counts.filter(col("phrase") == ANY_WORD).selectExpr(
            "lang", "a AS n"
        )
        max_width = max(1, config.max_frontier // max(1, totals.count()))
        queue, width = _build_initial_frontier(initial_counts), config.top
        while True:
            queue, width = _contenders(queue, config.top), min(
                width * config.widening, max_width
            )
            head = queue.filter(f"is_open AND position <= {width}")
            frontier = materialize(head.limit(config.max_frontier))
            if frontier.isEmpty():
                break
            counts = count_around(texts, frontier, config.max_words, config.min_count)
            queue = (
                queue.join(frontier, PHRASE_KEYS, "left_anti")
                .drop("position")
                .unionByName(
                    _score_unsubsumed_phrases(frontier, counts, config),
                    allowMissingColumns=True,
                )
                .unionByName(_expand_frontier(frontier, counts))
            )
        ranking = queue.join(totals, "lang").selectExpr(
            "lang", "position AS rank", "phrase", "a", "l", "r", "n", "score"
        )
        return write_table(ranking, output_path)


def _contenders(queue: DataFrame, top: int) -> DataFrame:
    """Rank open and scored phrases separately, and prune those that cannot make the top k."""
    order = [desc("score"), desc("a"), "phrase"]
    ranked = number_rows(materialize(queue), order, ["lang", "is_open"]).drop("n_rows")
    cutoff = expr(
        f"max(IF(NOT is_open AND position = {top}, struct(score, a), NULL)) AS bar"
    )
    path = scratch_path(queue.sparkSession, "bars")
    cutoffs = write_table(
        ranked.groupBy("lang").agg(count("*").alias("n_rows"), cutoff), path
    )
    return (
        join_stored_summary(ranked, cutoffs, path, ["lang"], spread=["phrase"])
        .filter(
            f"IF(is_open, bar IS NULL OR struct(score, a) >= bar, position <= {top})"
        )
        .drop("n_rows", "bar")
    )


def _build_initial_frontier(counts: DataFrame) -> DataFrame:
    """Seed the queue with bigrams. Unigrams give no useful bound, so all are expanded up front."""
    is_bigram = col("phrase").contains(" ")
    unigrams = counts.filter(~is_bigram & (col("phrase") != ANY_WORD))
    bigrams = join_salted(
        counts.filter(is_bigram).withColumn("prefix", _drop_last_word()),
        unigrams.selectExpr("lang", "phrase AS prefix", "a AS n_rows"),
        ["lang", "prefix"],
        spread=["phrase"],
    )
    return _to_queue_entries(bigrams.withColumn("prefix_counts", array("n_rows")))


def _expand_frontier(frontier: DataFrame, counts: DataFrame) -> DataFrame:
    parents = frontier.selectExpr(
        "lang", "phrase AS prefix", "array_append(prefix_counts, a) AS prefix_counts"
    )
    candidates = counts.withColumn("prefix", _drop_last_word())
    return _to_queue_entries(candidates.join(parents, ["lang", "prefix"]))


def _to_queue_entries(phrases: DataFrame) -> DataFrame:
    """Convert phrases to open queue entries, with the upper bound as their ``score``."""
    return phrases.selectExpr(
        *PHRASE_KEYS,
        "a",
        "prefix_counts",
        "true AS is_open",
        f"{_dice_score_sql('prefix_counts[0]', 'a')} AS score",
        "bigint(NULL) AS l",
        "bigint(NULL) AS r",
    )


def _score_unsubsumed_phrases(
    frontier: DataFrame, counts: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Compute exact scores for the frontier phrases that are not subsumed by a longer phrase.

    Checking one-word extensions is enough: if any longer phrase subsumes a phrase, so does an
    intermediate phrase with just one more word.
    """
    subphrase = explode(
        array(_drop_last_word(), regexp_replace("phrase", "^[^ ]+ ?", ""))
    )
    max_extension_counts = (
        counts.filter(col("phrase").contains(" "))
        .select("lang", subphrase.alias("phrase"), "a")
        .groupBy(*PHRASE_KEYS)
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        frontier.join(max_extension_counts, PHRASE_KEYS, "left")
        .filter(f"longer IS NULL OR 100BD * longer < {config.absorbed_percent}BD * a")
        .selectExpr(
            *PHRASE_KEYS, "a", "prefix_counts", "posexplode(prefix_counts) AS (cut, l)"
        )
        .withColumn(
            "rest", expr("substring_index(phrase, ' ', cut - size(prefix_counts))")
        )
    )
    return (
        splits.join(
            counts.selectExpr("lang", "phrase AS rest", "a AS r"), ["lang", "rest"]
        )
        .groupBy(*PHRASE_KEYS, "a")
        .agg(
            expr(
                f"min(struct({_dice_score_sql('l', 'r')} AS score, cut, l, r)) AS weakest"
            )
        )
        .selectExpr(
            *PHRASE_KEYS,
            "a",
            "false AS is_open",
            "weakest.score",
            "weakest.l",
            "weakest.r",
        )
    )


def _dice_score_sql(left: str, right: str) -> str:
    """Build the SQL for a split's Dice score, using decimals to avoid 64-bit overflow."""
    return f"({2 * SCORE_SCALE}BD * a) div (1BD * {left} + {right})"


def _drop_last_word() -> Column:
    return expr(
        "left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"
    )
