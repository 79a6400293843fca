"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any token, no merge can join them. Texts are split at all such
byte pairs and at the pre-tokenizer's word boundaries. The resulting fragments are short and repeat
often, so each distinct fragment is encoded once per batch and the results are concatenated.
"""

import heapq
import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.llm.pretokens import mark_word_starts
from tickerloom.llm.texts import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    segment_sums,
    text_or_empty,
    with_computed_columns,
)

ID_TYPE = np.dtype("<i4")
ID_BYTES = ID_TYPE.itemsize
NO_TOKEN = -1
NO_MERGE = np.iinfo(np.uint32).max
# Fragments up to this many bytes use the vectorized merge, which is quadratic in their length.
SHORT_FRAGMENT_LENGTH = 128


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. A merge's rank is its index in ``pairs`` and ``merged``."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    forced_cuts: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a model from a ``tokenizers`` JSON file.

        The lookup tables are serialized with each task, so executors do not need the file.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        ids = config["model"]["vocab"]
        decoder = _build_byte_decoder()
        id_to_bytes = {
            token_id: bytes(map(decoder.get, token)) for token, token_id in ids.items()
        }
        inner_pairs = {
            a << 8 | b for token in id_to_bytes.values() for a, b in pairwise(token)
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        return cls(
            # All out-of-range ids map to one extra, empty entry at the end.
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
            ),
            byte_ids=np.array(
                [ids[char] for char in sorted(decoder, key=decoder.get)], ID_TYPE
            ),
            pairs=pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], dtype="int64"
            ),
            merged=np.array([ids[left + right] for left, right in merges], ID_TYPE),
            forced_cuts=~np.isin(np.arange(1 << 16), list(inner_pairs)),
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids packed into little-endian 32-bit integers."""
        data, offsets = to_byte_buffer(texts)
        boundaries = self.cut_points(data, offsets)
        fragments = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._encode_fragments(fragments.dictionary).take(fragments.indices)
        )
        return from_byte_buffer(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids``, delimited by ``offsets``, into a string."""
        clipped_ids = np.minimum(ids.astype(np.uint64), len(self.spellings) - 1)
        data, token_offsets = to_byte_buffer(self.spellings.take(clipped_ids))
        raw_texts = from_byte_buffer(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def cut_points(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each fragment start, followed by the end offset.

        Special tokens are never split.
        """
        special_spans = self._special_spans(data, offsets)
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[offsets] = True
        is_segment_boundary[[offset for span in special_spans for offset in span]] = (
            True
        )
        is_split = mark_word_starts(data, is_segment_boundary)
        is_split[1:-1] |= self.forced_cuts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        for start, stop in special_spans:
            is_split[start + 1 : stop] = False
        return np.flatnonzero(is_split)

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special_ids:
            return []
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        search = re.compile(b"|".join(map(re.escape, longest_first))).finditer
        return [
            match.span()
            for bounds in pairwise(offsets)
            for match in search(data, *bounds)
        ]

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(fragments)
        symbols = self.byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        # Each fragment's tokens are written within its byte range; unused slots hold NO_TOKEN.
        tokens = np.full(len(data), NO_TOKEN, ID_TYPE)
        for special_token, token_id in self.special_ids.items():
            if (idx := pc.index(fragments, special_token).as_py()) >= 0:
                tokens[starts[idx]], sizes[idx] = token_id, 0
        is_long = sizes > SHORT_FRAGMENT_LENGTH
        for start, size in zip(starts[is_long], sizes[is_long]):
            tokens[start : start + size] = self._merge_long(
                symbols[start : start + size]
            )
        self._merge_short(symbols, starts[~is_long], sizes[~is_long], tokens)
        used = tokens != NO_TOKEN
        return from_byte_buffer(
            tokens[used],
            ID_BYTES * sizes_to_offsets(segment_sums(used, offsets, np.int64)),
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Apply vectorized BPE merges to short fragments, writing the results into ``tokens``.

        Fragments of equal width form a matrix. Applying a row's lowest-ranked merge moves it to the
        next narrower matrix. Every row ends in a ``NO_TOKEN`` sentinel, which also serves as the
        left neighbour of its first token through index -1.
        """
        max_width = sizes.max(initial=0)
        ids = np.empty((0, max_width + 1), ID_TYPE)
        row_starts = starts[:0]
        ranks = np.empty(ids.shape, np.uint32)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            new_ids = np.full((len(new_starts), width + 1), NO_TOKEN, ID_TYPE)
            new_ids[:, :-1] = symbols[new_starts[:, None] + np.arange(width)]
            ranks = np.vstack(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )
            ids = np.vstack([ids, new_ids])
            row_starts = np.r_[row_starts, new_starts]

            best_col = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(best_col)), best_col]
            done = best_rank == NO_MERGE
            tokens[row_starts[done, None] + np.arange(width)] = ids[done, :-1]

            keep_mask = ~done[:, None] & (np.arange(width + 1) != best_col[:, None])
            ids = ids[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            row_starts = row_starts[~done]
            best_col = best_col[~done]
            row = np.arange(len(ids))
            ids[row, best_col] = merged_ids = self.merged[best_rank[~done]]
            ranks[row, best_col - 1] = self._ranks(ids[row, best_col - 1], merged_ids)
            ranks[row, best_col] = self._ranks(merged_ids, ids[row, best_col + 1])

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Apply BPE merges to one fragment using a heap. Vacated positions hold ``NO_TOKEN``."""
        ids = [*symbols.tolist(), NO_TOKEN]
        ranks = [*self._ranks(symbols, np.array(ids[1:])).tolist(), NO_MERGE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed], ranks[removed] = (
                int(self.merged[rank]),
                NO_TOKEN,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = ids[left] << 32 | ids[right]
                ranks[left] = (
                    self.pairs.get_loc(pair) if pair in self.pairs else NO_MERGE
                )
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return ids[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. A miss gives -1, which wraps around to ``NO_MERGE``."""
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column.

    The ids match the ``tokenizers`` library with ``add_special_tokens=False``. The column is an
    integer array or, if ``packed``, the little-endian 32-bit binary format that trainers read from
    disk. Null or empty texts produce no ids, and long texts are never truncated. Rows map one to
    one, so duplicates are preserved and empty input gives empty output. An existing ``token_ids``
    column is replaced; all other columns pass through.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = vocabulary.encode(texts)
        if packed:
            return [encoded]
        data, offsets = to_byte_buffer(encoded)
        return [pa.ListArray.from_arrays(offsets // ID_BYTES, data.view(ID_TYPE))]

    schema = f"token_ids {'binary' if packed else 'array<int>'}"
    return with_computed_columns(documents, encode_batch, schema, text_or_empty())


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded_text`` column, keeping special tokens.

    Unknown and null ids are skipped, rows without ids decode to an empty string, and invalid UTF-8
    is replaced with U+FFFD. Rows and other columns are handled as in ``encode_texts``.
    """

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(token_ids.type):
            ids = token_ids.flatten().fill_null(NO_TOKEN).to_numpy()
            sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy()
            return [vocabulary.decode(ids, sizes_to_offsets(sizes))]
        data, offsets = to_byte_buffer(token_ids.fill_null(b""))
        return [vocabulary.decode(data.view(ID_TYPE), offsets // ID_BYTES)]

    return with_computed_columns(
        encoded_df, decode_batch, "decoded_text string", "token_ids"
    )


def _build_byte_decoder() -> dict[str, int]:
    """Build the mapping from token characters to bytes.

    Visible Latin-1 characters map to themselves; other bytes use code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(others)
    }


def _validate_tokenizer_config(config: dict) -> None:
    """Raise ``ValueError`` if the config uses unsupported options that would change the ids."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normaliser or further options is supported"
        )
