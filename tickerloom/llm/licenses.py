"""Find the licences that a text states, by sentence rules and with built-in functions only.

Sentences are normalised and mapped to the identifiers of known licence sentences.
The sequence of identifiers is then matched against ordered rules (German, Manabe and Inoue 2010).
All of it happens within the row, so nothing is shuffled.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from tickerloom.llm.license_rules import (
    CATEGORIES,
    CLAUSES,
    TRIGGER_KEYWORDS,
    LEGAL_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    SHORT_NAMES,
    NORMALIZATION_RULES,
    Rule,
)
from tickerloom.llm.texts import text_or_empty, with_struct_fields
from tickerloom.operators.shape import record

UNKNOWN = "unknown"
# Licence texts are wrapped and often commented out, so a line break ends a sentence only before a
# line without words or after an SPDX tag.
SENTENCE_END = r"[.!?](?<!\b(?:v|ver|inc|ltd|co|corp)\.)\s|\n[^\p{L}\p{N}\n]*+\n"
SPDX_LINE = r"(spdx-license-identifier:[^\n]*)"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add what the whole ``text``, of any length, says about its licensing.

    - ``license_sentences``: the identifiers in text order; ``unknown`` for any other sentence
      that sounds legal. That also breaks a rule, since an altered licence is another licence.
    - ``licenses``: the distinct licences found, in the order of the rules.
    - ``license_category``: the most restrictive of their categories, or ``none``.

    A null or empty text has empty lists. Identifiers that start at the same word are ordered by
    name. Rows map one to one, so repeated rows stay repeated and an empty table stays empty.
    Existing columns of the three names are replaced; all others pass through.
    """
    identified = documents.withColumn(
        "license_sentences", _extract_sentence_ids(sentences)
    )
    return with_struct_fields(identified, _apply_rules(col("license_sentences"), rules))


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return reduce(operator.or_, [text.contains(word) for word in words])


def _has_trigger_keyword(text: Column) -> Column:
    at_word_start = [
        text.contains(name) & text.rlike(rf"{name}(?<![\p{{L}}\p{{N}}]{name})")
        for name in SHORT_NAMES
    ]
    return reduce(operator.or_, at_word_start, _contains_any(text, TRIGGER_KEYWORDS))


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda so_far, pair: regexp_replace(so_far, *pair), replacements, text
    )


def _extract_sentence_ids(sentences: Mapping[str, str]) -> Column:
    def split(text: Column) -> Column:
        return F.split(regexp_replace(text, SPDX_LINE, "$1. "), SENTENCE_END)

    def normalise(sentence: Column) -> Column:
        return F.split(
            _apply_replacements(
                trim(_apply_replacements(sentence, NORMALIZATION_RULES)), CLAUSES
            ),
            "\n",
        )

    def identify(sentence: Column) -> Column:
        places = [
            regexp_instr(sentence, lit(rf"\b(?:{it})\b")) for it in sentences.values()
        ]
        tried = arrays_zip(
            array(*places).alias("place"), lit(list(sentences)).alias("name")
        )
        return sort_array(F.filter(tried, lambda it: it["place"] > 0))["name"]

    def read(sentence: Column) -> Column:
        nothing = array().cast("array<string>")
        otherwise = when(
            _contains_any(sentence, LEGAL_KEYWORDS), lit([UNKNOWN])
        ).otherwise(nothing)
        return aggregate(
            normalise(sentence),
            nothing,
            lambda found, clause: concat(found, identify(clause)),
            lambda found: when(size(found) > 0, found).otherwise(otherwise),
        )

    def worth_reading(texts: Column) -> Column:
        """The cues hold for the standard sentences only, so with others everything is read."""
        return (
            F.filter(texts, _has_trigger_keyword)
            if sentences is SENTENCE_PATTERNS
            else texts
        )

    suspects = worth_reading(array(lower(text_or_empty())))
    return flatten(transform(worth_reading(flatten(transform(suspects, split))), read))


def _apply_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """Try the rules in order on the sequence, written as ``<first><second>``."""
    columns = {
        "license": [rule.license for rule in rules],
        "category": [rule.category for rule in rules],
        "wanted": [
            "".join(f"<{name}>" for name in rule.sentences.split()) for rule in rules
        ],
    }
    table = arrays_zip(*(lit(values).alias(name) for name, values in columns.items()))
    no_rules = F.slice(table, 1, 0)

    def attempt(state: Column, rule: Column) -> Column:
        used_up = record(
            rest=replace(state["rest"], rule["wanted"], lit("<>")),
            matched=concat(state["matched"], array(rule)),
        )
        return when(state["rest"].contains(rule["wanted"]), used_up).otherwise(state)

    def conclude(state: Column) -> Column:
        stated = array_intersect(
            lit([*CATEGORIES, ALL_RIGHTS_RESERVED]), state["matched"]["category"]
        )
        return record(
            licenses=array_distinct(state["matched"]["license"]),
            license_category=coalesce(get(stated, 0), lit("none")),
        )

    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    to_try = when(size(identifiers) > 0, table).otherwise(no_rules)
    return aggregate(to_try, record(rest=sequence, matched=no_rules), attempt, conclude)
