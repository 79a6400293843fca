"""Document fingerprints by consistent weighted sampling, with built-in functions only.

A text is a bag of lower-case words, each weighted by its count. For every sample, a word draws
``r`` and ``c`` from Gamma(2, 1) and ``beta`` uniformly, all from a hash of the word and the sample.
Its level is ``t = floor(ln(weight) / r + beta)``, and the sample is the (word, level) with the
least ``a = c / exp(r * (t - beta + 1))``. Two texts agree in a sample with the probability
``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard similarity (Ioffe 2010).

With uniform draws u1..u4, ``r = -ln(u1 * u2)``, ``beta = -ln(u1) / r`` and ``c = -ln(u3 * u4)``
have those laws and are independent. Then ``a = c * u2 * (u1 * u2)^t``, which has a lower bound
without logarithms. The text's heaviest words run first, and a word whose bound is above their best
``a`` cannot win. That spares most words the costly part and never changes a sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    col,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tickerloom.functions.numeric import as_column
from tickerloom.llm.texts import text_or_empty
from tickerloom.operators.shape import evaluate_once

N_SAMPLES = 64
# Samples are aggregated in bands, which keeps the generated code small enough to be compiled.
BAND_SAMPLES = 16
# A sample is written as this many hex digits, so different ones look alike once in 4,096 times.
SAMPLE_DIGITS = 3
# So many of a text's heaviest words set the time that the others must be able to beat.
N_PRUNING_TERMS = 3
# Times are compared as whole multiples of one over this.
TIME_STEPS = 10**8

# Where each uniform draw lies in the 64-bit hash: (lowest bit, bits). Long texts are decided by
# very small values of u2.
_DRAW_BITS = {"u1": (0, 12), "u2": (12, 28), "u3": (40, 12), "u4": (52, 12)}


def fingerprint_texts(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), n_samples: int = N_SAMPLES
) -> DataFrame:
    """The ``keys`` and a hex ``fingerprint`` of the whole ``text``, however long it is.

    There is one row per distinct keys and text, so repeated rows collapse; null is a key like any
    other. Texts that are null or have no words share one fingerprint. Words that tie in a sample
    yield the smaller digits. An empty table gives no rows, and other columns are ignored. Only
    samples are shuffled, never texts or words.
    """
    if n_samples <= 0 or n_samples % BAND_SAMPLES:
        raise ValueError(f"n_samples must be a positive multiple of {BAND_SAMPLES}")
    aliases = {f"key_{number}": name for number, name in enumerate(keys)}
    identity = [*aliases, "text_hash"]
    texts = documents.select(
        *(col(name).alias(alias) for alias, name in aliases.items()),
        text_or_empty().alias("text"),
    ).withColumn("text_hash", xxhash64("text"))

    entries = _build_sample_candidates(
        _compute_term_weights(texts, identity), identity, n_samples
    )
    labels = ", ".join(
        f"coalesce(min(IF(lane = {lane}, entry, NULL)), 0) % {16**SAMPLE_DIGITS}"
        for lane in range(BAND_SAMPLES)
    )
    digits = f"format_string('{f'%0{SAMPLE_DIGITS}x' * BAND_SAMPLES}', {labels})"
    in_order = "sort_array(collect_list(struct(band, digits))).digits"
    return (
        entries.groupBy(*identity, "band")
        .agg(expr(digits).alias("digits"))
        .groupBy(*identity)
        .agg(expr(f"array_join({in_order}, '')").alias("fingerprint"))
        .select(
            *(col(alias).alias(name) for alias, name in aliases.items()), "fingerprint"
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of samples in which two fingerprints of one size agree; null if either is null."""
    pattern = lit("." * SAMPLE_DIGITS)
    ours, theirs = (
        regexp_extract_all(as_column(it), pattern, 0) for it in (left, right)
    )
    agreeing = array_remove(
        zip_with(ours, theirs, lambda one, other: one == other), False
    )
    return try_divide(array_size(agreeing) * SAMPLE_DIGITS, length(as_column(left)))


def _compute_term_weights(texts: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Per text: its distinct word hashes with their counts, and the ``heaviest`` of them.

    They are found by sorting within the row. A text without words has the empty word once.
    """
    words = array_remove(split(lower("text"), r"\s"), "")
    hashes = transform(words, lambda word: xxhash64(word))
    run_ends = (
        "filter(sequence(1, total), at -> NOT (terms[at - 1] <=> get(terms, at)))"
    )
    weights = (
        "transform(ends, (stop, at) -> double(stop - coalesce(get(ends, at - 1), 0)))"
    )
    heaviest = (
        f"transform(slice(sort_array(weights, false), 1, {N_PRUNING_TERMS}),"
        " weight -> element_at(weighted, int(array_position(weights, weight))))"
    )
    return (
        texts.select(*identity, evaluate_once(hashes).alias("hashes"))
        .selectExpr(
            *identity, "IF(size(hashes) > 0, sort_array(hashes), array(0L)) AS terms"
        )
        .select(*identity, evaluate_once(col("terms")).alias("terms"))
        .withColumn("total", size("terms"))
        .withColumn("ends", expr(run_ends))
        .withColumns({"weights": expr(weights), "terms": array_distinct("terms")})
        .withColumn("weighted", arrays_zip("terms", "weights"))
        .selectExpr(
            *identity, "double(total) AS total", "weighted", f"{heaviest} AS heaviest"
        )
    )


def _build_sample_candidates(
    terms: DataFrame, identity: Sequence[str], n_samples: int
) -> DataFrame:
    """Per sample, the words that may win it, as one number: ``a`` above the (word, level) label."""
    hashes = ", ".join(
        f"xxhash64(term ^ band ^ {lane}L)" for lane in range(BAND_SAMPLES)
    )
    draws = {
        name: f"(((shiftrightunsigned(bits, {low}) & {2**width - 1}L) + 0.5D)"
        f" * {2.0**-width:.20e}D)"
        for name, (low, width) in _DRAW_BITS.items()
    }
    # The level is 0 unless weight * u2 reaches 1, and exp(r * (t - beta)) never exceeds the weight.
    level = "IF(weight * {u2} < 1, 0, floor(ln({u1} / weight) / ln({u1} * {u2})))"
    decay = "IF(weight * {u2} < 1, 1D, pow({u1} * {u2}, " + level + "))"
    time = "-ln({u3} * {u4}) * {u2} * " + decay + " * total"
    least_time = "IF(weight * u2 < 1, weight, u1) * u2 * (1 - u3 * u4) * total"
    paces = (
        f"transform(sequence(0L, {n_samples - 1}L), sample -> 2D / {TIME_STEPS} + array_min("
        "zip_with(heaviest.weights, transform(heaviest.terms, term -> xxhash64(term ^ sample)),"
        f" (weight, bits) -> {time.format(**draws)})))"
    )
    columns = {name: name for name in draws}
    n_labels = 16**SAMPLE_DIGITS
    return (
        terms.selectExpr(*identity, "total", "weighted", f"{paces} AS paces")
        .selectExpr(
            *identity, "total", "paces", "inline_outer(weighted) AS (term, weight)"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, {n_samples - 1}L, {BAND_SAMPLES}L)) AS band"
        )
        .selectExpr("*", f"posexplode(array({hashes})) AS (lane, bits)")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in draws.items()))
        .filter(f"{least_time} <= weight * get(paces, int(band) + lane)")
        .selectExpr(
            *identity,
            "band",
            "lane",
            f"bigint(least({time.format(**columns)}, 1e6) * {TIME_STEPS}D) * {n_labels}"
            f" + ((term ^ {level.format(**columns)}) & {n_labels - 1}) AS entry",
        )
    )
