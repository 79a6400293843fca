"""Vectorized word boundary detection that matches the byte-level pre-tokenizer.

A word is a run of letters, digits or other symbols with at most one leading space; a run of
whitespace; or an English contraction. Tokens never cross word boundaries.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per class: letter, digit, symbol. A character that merges with none is whitespace.
CHAR_CLASS_EXAMPLES = "a1!"
WHITE_SPACE = len(CHAR_CLASS_EXAMPLES)


def mark_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first byte of every word in UTF-8 ``data``.

    ``text_starts`` marks the first byte of each text. Both masks have an extra entry for the end.
    """
    char_classes = _classify_bytes(data)
    word_starts = text_starts.copy()
    word_starts[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word: a space becomes the word's prefix, and
    # any other whitespace character becomes a word of its own.
    is_whitespace = char_classes == WHITE_SPACE
    before_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~text_starts[1:-1]
    is_prefix_space = before_word & (data[:-1] == ord(" "))
    word_starts[1:-1] &= ~is_prefix_space
    word_starts[:-2] |= is_prefix_space
    standalone_idx = np.flatnonzero(before_word & ~is_prefix_space)
    while (is_continuation_byte := (data[standalone_idx] & 0xC0) == 0x80).any():
        standalone_idx -= is_continuation_byte
    word_starts[standalone_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & word_starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~text_starts[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        word_starts[matches + 1] = False
        word_starts[matches + 1 + len(suffix)] = True
    return word_starts


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = _classify_code_points(np.arange(128)).take(data, mode="clip")
    non_ascii_idx = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii_idx] = np.repeat(
        _classify_code_points(distinct)[inverse], byte_lengths
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify_char(char: str) -> int:
        merges = (
            len(pre_tokenize(example + char)) == 1 for example in CHAR_CLASS_EXAMPLES
        )
        return next(
            (char_class for char_class, merged in enumerate(merges) if merged),
            WHITE_SPACE,
        )

    return np.array(
        [classify_char(chr(code_point)) for code_point in code_points], np.uint8
    )
