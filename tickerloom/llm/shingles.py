"""Compute the set of word shingles of a text, as sorted 64-bit hashes.

A-Z are lowercased and words are split on ASCII whitespace. A text shorter than the shingle width
yields a single shingle of all its words, and a text without words yields none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.texts import split_words

SHINGLE_WORDS = 5


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.indices
    ]
    ngram_hashes = _hash_word_ngrams(word_hashes, width)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < width:
            shingle_sets.append(
                _hash_word_ngrams(word_hashes[start:stop], stop - start)
            )
        else:
            hashes = np.sort(ngram_hashes[start : stop - width + 1])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
    return shingle_sets


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_word_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    ngram_hashes = word_hashes
    for offset in range(1, width):
        ngram_hashes = splitmix64_mix(ngram_hashes[:-1]) + word_hashes[offset:]
    return splitmix64_mix(ngram_hashes)
