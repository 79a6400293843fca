"""A bidirectional FM-index over one vocabulary shard, with vectorised batch search.

The words are concatenated into a cyclic text, each preceded by a delimiter. A search state holds
the pattern's suffix array interval in that text and the reversed pattern's interval in the reversed
text. Both intervals have the same size and are updated together, so a pattern can be extended in
either direction (Lam et al. 2009).
"""

from collections.abc import Sequence

import numpy as np

from tickerloom.llm.texts import sizes_to_offsets

DELIMITER = 0
LEFT, RIGHT = -1, 1
# Row indices of a state array: the forward and reverse interval starts, the interval size, the
# query index, and the text position of the next character to match.
START, MIRRORED_START, SIZE, SEARCH, PLACE = range(5)


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix of zero counts."""

    def __init__(self, text: np.ndarray) -> None:
        symbols = text[_sort_rotations(text) - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._levels.append((bit, sizes_to_offsets(is_zero)))
            symbols = np.r_[symbols[is_zero], symbols[~is_zero]]
        _, first_indices, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._to_ranks = sizes_to_offsets(counts)[:-1] - first_indices

    def narrow(self, start: np.ndarray, size: np.ndarray, symbols: np.ndarray) -> tuple:
        """Run one backward search step, prepending a symbol to each pattern.

        Return the new starts and sizes, and the count of smaller symbols in each input interval.
        """
        n_smaller = 0
        for bit, zeros in self._levels:
            zeros_before = zeros[start]
            is_one = symbols >> bit & 1
            zeros_inside = zeros[start + size] - zeros_before
            n_smaller = n_smaller + is_one * zeros_inside
            start = zeros_before + is_one * (zeros[-1] + start - 2 * zeros_before)
            size = zeros_inside + is_one * (size - 2 * zeros_inside)
        return start + self._to_ranks[symbols], size, n_smaller

    def preceding(
        self, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each interval, as (interval indices, symbols) arrays."""
        interval_ids = np.arange(len(start))
        symbols = np.zeros(len(start), np.int64)
        for bit, zeros in self._levels:
            zeros_before = zeros[start]
            zeros_inside = zeros[start + size] - zeros_before
            one_branch = (
                interval_ids,
                symbols | 1 << bit,
                zeros[-1] + start - zeros_before,
                size - zeros_inside,
            )
            branches = np.hstack(
                [(interval_ids, symbols, zeros_before, zeros_inside), one_branch]
            )
            interval_ids, symbols, start, size = branches.compress(
                branches[-1] > 0, axis=1
            )
        return interval_ids, symbols


class WordIndex:
    """An index of distinct, non-empty words sorted by code point. A word's id is its rank."""

    def __init__(self, words: Sequence[str]) -> None:
        self._lengths = np.array([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.unique(code_points, return_inverse=True)[1] + 1
        text = np.insert(symbols, sizes_to_offsets(self._lengths)[:-1], DELIMITER)
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(text),
            RIGHT: _BurrowsWheelerTransform(text[::-1]),
        }
        self._ring = np.r_[text, DELIMITER]
        self._firsts = sizes_to_offsets(self._lengths + 1)[:-1] + 1

    def one_edit_away(
        self, word_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, word ids) for words at edit distance exactly 1 from each query.

        A query covers the words whose first mismatch is at a position in ``[start, stop)``, where
        an appended character has a position equal to the word length. Queries over disjoint spans
        therefore return no duplicates. The longer side of the span is matched first, without edits.
        """
        word_offsets = self._firsts[word_ids]
        lengths = self._lengths[word_ids]
        spans = np.array([word_offsets + starts, word_offsets + stops])
        initial_states = np.zeros((5, len(word_ids)), np.int64)
        initial_states[SIZE], initial_states[SEARCH] = len(self._ring) - 1, np.arange(
            len(word_ids)
        )
        is_rightward = starts >= lengths - stops
        matches = []
        for direction, mask, start_pos in (
            (RIGHT, is_rightward, spans[0]),
            (LEFT, ~is_rightward, spans[1] - 1),
        ):
            initial_states[PLACE] = start_pos - direction
            anchored = self._to_delimiter(initial_states[:, mask], -direction)
            anchored[PLACE] = start_pos[anchored[SEARCH]]
            matches.append(
                self._to_delimiter(
                    self._with_one_edit(anchored, direction, spans), direction
                )
            )
        return tuple(np.hstack(matches)[[SEARCH, START]])

    def _with_one_edit(
        self, states: np.ndarray, direction: int, spans: np.ndarray
    ) -> np.ndarray:
        """Scan the spans, branching on each insertion, substitution or deletion that matches."""
        branches = [states[:, :0]]
        while states.size:
            symbols = self._ring[states[PLACE]]
            is_letter = symbols != DELIMITER
            # Deleting any character of a repeated run gives the same word, so delete only the last.
            is_run_end = symbols != self._ring.take(states[PLACE] + 1, mode="clip")
            mismatched = self._with_other_letter(states, direction)
            matched = self._extended(states, symbols, direction)
            insertions = (
                mismatched
                if direction == RIGHT
                else _advance_states(
                    self._with_other_letter(matched, direction), direction
                )
            )
            substitutions = _advance_states(
                mismatched[:, self._ring[mismatched[PLACE]] != DELIMITER], direction
            )
            branches += [
                insertions,
                substitutions,
                _advance_states(states[:, is_letter & is_run_end], direction),
            ]
            states = _advance_states(matched, direction)
            start, stop = spans[:, states[SEARCH]]
            states = states[:, (start <= states[PLACE]) & (states[PLACE] < stop)]
        return np.hstack(branches)

    def _with_other_letter(self, states: np.ndarray, direction: int) -> np.ndarray:
        """Extend each state by every indexed character that differs from its current one."""
        start = states[START if direction == LEFT else MIRRORED_START]
        state_ids, symbols = self._transforms[direction].preceding(start, states[SIZE])
        is_mismatch = (symbols != DELIMITER) & (
            symbols != self._ring[states[PLACE, state_ids]]
        )
        return self._extended(
            states[:, state_ids[is_mismatch]], symbols[is_mismatch], direction
        )

    def _to_delimiter(self, states: np.ndarray, direction: int) -> np.ndarray:
        """Return the states that match exactly up to and including the next delimiter."""
        completed = [states[:, :0]]
        while states.size:
            symbols = self._ring[states[PLACE]]
            states = self._extended(states, symbols, direction)
            states[PLACE] += direction
            has_match = states[SIZE] > 0
            at_end = symbols == DELIMITER
            completed.append(states.compress(has_match & at_end, axis=1))
            states = states.compress(has_match & ~at_end, axis=1)
        return np.hstack(completed)

    def _extended(
        self, states: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        search_row, opposite_row = (
            (START, MIRRORED_START) if direction == LEFT else (MIRRORED_START, START)
        )
        states = states.copy()
        narrowed = self._transforms[direction].narrow(
            states[search_row], states[SIZE], symbols
        )
        states[search_row], states[SIZE], n_smaller = narrowed
        states[opposite_row] += n_smaller
        return states


def _advance_states(states: np.ndarray, direction: int) -> np.ndarray:
    states = states.copy()
    states[PLACE] += direction
    return states


def _sort_rotations(text: np.ndarray) -> np.ndarray:
    """Return the cyclic suffix array, built by prefix doubling. All rotations must be distinct."""
    ranks, prefix_length = text, 1
    while ranks.max() + 1 < len(text):
        ranks = np.unique(
            ranks * len(text) + np.roll(ranks, -prefix_length), return_inverse=True
        )[1]
        prefix_length *= 2
    return np.argsort(ranks)
