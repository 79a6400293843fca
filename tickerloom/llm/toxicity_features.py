"""Dense feature extraction for the toxicity classifier."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.texts import (
    TokenizedTexts,
    to_byte_buffer,
    segment_sums,
    split_words,
)

# Words are also looked up by prefix, which matches inflections not seen in training.
STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = " *"
# Minimum strength, in log-odds, for a word to count as a hit in each tier.
SEVERITY_TIERS = {"mild": 1.0, "clear": 3.0, "severe": 4.0}
TOP_K_WORDS = 3
PROXIMITY_WINDOW = 5
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves youre u ur
    du dich dir dein deine deiner euch euer eure
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
EDGE_PUNCTUATION = string.punctuation + "“”„‘’«»…¡¿"

ABUSE_FEATURES = (
    *(f"{tier}_{metric}" for tier in SEVERITY_TIERS for metric in ("hits", "density")),
    *(f"strength_{rank + 1}" for rank in range(TOP_K_WORDS)),
    "second_person_proximity",
)
STYLE_FEATURES = (
    "second_person_rate",
    "capitals_rate",
    "obfuscation_rate",
    "punctuation_rate",
    "exclamation_rate",
    "n_words",
)
FEATURES = (*ABUSE_FEATURES, *STYLE_FEATURES)


class Lexicon(NamedTuple):
    """Words and stems, with three rows of strengths.

    Rows 0 and 1 hold leave-one-out strengths for training texts with that label. Excluding a text's
    own contribution avoids target leakage, so the trees learn how well the lexicon generalizes.
    Row 2 is used for unseen texts.
    """

    terms: pa.Array
    strengths: np.ndarray


UNSEEN_ROW = 2


def build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
) -> np.ndarray:
    """Build a texts-by-``FEATURES`` matrix. Pass ``labels`` for the lexicon's training texts."""
    words = split_words(texts)
    normalized, is_obfuscated = normalize_words(words.distinct)
    n_words = np.diff(words.offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    lexicon_rows = UNSEEN_ROW if labels is None else labels[text_ids]
    strengths = _lookup_strengths(normalized, lexicon)[lexicon_rows, words.indices]
    hits = np.flatnonzero(strengths)
    is_second_person = _to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON)))

    def per_word_rate(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_words, 1)

    columns = []
    for min_strength in SEVERITY_TIERS.values():
        counts = np.bincount(
            text_ids[hits], strengths[hits] >= min_strength, len(texts)
        )
        columns += [counts, per_word_rate(counts)]
    word_ids = normalized.dictionary_encode().indices.to_numpy()[words.indices[hits]]
    columns += list(
        _top_k_strengths(text_ids[hits], word_ids, strengths[hits], len(texts))
    )
    columns.append(
        _pronoun_proximity(
            hits, np.flatnonzero(is_second_person[words.indices]), text_ids, len(texts)
        )
    )
    for mask in (
        is_second_person,
        _to_numpy_mask(pc.utf8_is_upper(words.distinct)),
        is_obfuscated,
    ):
        columns.append(per_word_rate(segment_sums(mask[words.indices], words.offsets)))
    for chars in (string.punctuation, "!?"):
        columns.append(per_word_rate(_count_characters(words, chars)))
    return np.column_stack([*columns, n_words])


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, strip punctuation and deobfuscate words. Also return a mask of obfuscated words.

    Obfuscation means leetspeak, punctuation between letters, or a letter typed three or more times.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(words), EDGE_PUNCTUATION)
    data, offsets = to_byte_buffer(normalized)
    triple_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    is_candidate = ~_to_numpy_mask(pc.utf8_is_alpha(normalized))
    is_candidate[np.searchsorted(offsets, triple_starts, "right") - 1] = True

    candidates = [
        re.sub("['’]", "", word) for word in normalized.filter(is_candidate).to_pylist()
    ]
    cleaned = [_deobfuscate(word) for word in candidates]
    is_obfuscated = is_candidate.copy()
    is_obfuscated[is_candidate] = [
        before != after for before, after in zip(candidates, cleaned)
    ]
    return (
        pc.replace_with_mask(
            normalized, pa.array(is_candidate), pa.array(cleaned, normalized.type)
        ),
        is_obfuscated,
    )


def expand_terms(normalized: pa.Array) -> list[pa.Array]:
    """Return the words and one array of stems per stem length, null where a word is too short."""
    lengths, (marker, separator) = pc.utf8_length(normalized), pa.array(
        [STEM_MARKER, ""], normalized.type
    )
    forms = [pc.if_else(pc.greater(lengths, 0), normalized, None)]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), marker, separator
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    return forms


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _deobfuscate(word: str) -> str:
    if 3 * sum(map(str.isalpha, word)) < len(word):
        return word
    letters = "".join(filter(str.isalpha, word.translate(LEETSPEAK_TABLE)))
    return re.sub(r"(.)\1\1+", r"\1", letters)


def _lookup_strengths(normalized: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return each word's maximum term strength in each lexicon row, or 0 if no term matches."""
    strengths = np.zeros((len(lexicon.strengths), len(normalized)), np.float32)
    for form in expand_terms(normalized):
        matches = pc.index_in(form, lexicon.terms)
        in_lexicon = _to_numpy_mask(matches.is_valid())
        term_ids = matches.drop_null().to_numpy()
        strengths[:, in_lexicon] = np.maximum(
            strengths[:, in_lexicon], lexicon.strengths[:, term_ids]
        )
    return strengths


def _top_k_strengths(
    text_ids: np.ndarray, word_ids: np.ndarray, strengths: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the strengths of each text's top ``TOP_K_WORDS`` distinct words, one row per rank."""
    _, unique_idx = np.unique(text_ids << 32 | word_ids, return_index=True)
    order = unique_idx[np.lexsort((-strengths[unique_idx], text_ids[unique_idx]))]
    ranks = np.arange(len(order)) - np.searchsorted(text_ids[order], text_ids[order])
    in_top_k = ranks < TOP_K_WORDS
    top_strengths = np.zeros((TOP_K_WORDS, n_texts))
    top_strengths[ranks[in_top_k], text_ids[order[in_top_k]]] = strengths[
        order[in_top_k]
    ]
    return top_strengths


def _pronoun_proximity(
    hits: np.ndarray, pronouns: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's inverse minimum distance from a hit to a nearby second-person word."""
    proximity = np.zeros(n_texts)
    for distance in range(PROXIMITY_WINDOW, 0, -1):
        for offset in (-distance, distance):
            nearby_hits = hits[np.isin(hits + offset, pronouns)]
            proximity[
                text_ids[
                    nearby_hits[text_ids[nearby_hits] == text_ids[nearby_hits + offset]]
                ]
            ] = (1 / distance)
    return proximity


def _count_characters(words: TokenizedTexts, chars: str) -> np.ndarray:
    data, offsets = to_byte_buffer(words.distinct)
    is_target_byte = np.isin(np.arange(256), list(chars.encode()))
    return segment_sums(
        segment_sums(is_target_byte[data], offsets)[words.indices], words.offsets
    )
