"""Pack documents into training sequences using shortest-pack-first histogram packing.

Which lengths share a sequence depends only on the number of pieces of each length (Krell et al.
2021, arXiv:2107.02027). The plan is therefore built from one count per length, regardless of corpus
size, and each piece is assigned a slot by its rank among the pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tickerloom.llm.bpe import ID_BYTES, Vocabulary, encode_texts
from tickerloom.operators.ordering import number_rows
from tickerloom.storage import materialize

SEQUENCE_TOKENS = 1024


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences, run-length encoded as (length, repeats) pairs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int


class Slot(NamedTuple):
    """The placement of pieces of one length with zero-based rank in [first_rank, stop_rank)."""

    length: int
    first_rank: int
    stop_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split only where ``capacity`` is exceeded.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its packed ``token_ids``.
    Null or empty text yields only the EOS token, and long text yields as many pieces as needed.
    Every row counts as a document, even if its ID is null or duplicated. Other columns are ignored.
    """
    encoded = encode_texts(documents.select("doc_id", "text"), vocabulary, packed=True)
    with_eos = encoded.select(
        "doc_id",
        concat("token_ids", lit(eos_token_id.to_bytes(ID_BYTES, "little"))).alias(
            "ids"
        ),
    ).withColumn("doc_tokens", expr(f"length(ids) div {ID_BYTES}"))
    start_offsets = expr(f"sequence(0L, doc_tokens - 1, {capacity}L)")
    return with_eos.withColumn("start", explode_outer(start_offsets)).selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {capacity}) AS length",
        "doc_tokens",
        f"substring(ids, int({ID_BYTES} * start + 1), {ID_BYTES * capacity}) AS token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    order: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` by its ``length``.

    Pieces of equal length are placed in the given ``order``, so the result does not depend on
    partitioning. Duplicate rows are placed separately, and empty input stays empty. Existing
    columns with these two names are overwritten; all others pass through. Raises ``ValueError`` if
    any length is null or outside 1..``capacity``.
    """
    row_id_col = f"_{uuid4().hex}"
    pieces_with_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces_with_ids.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    plan = [slot._asdict() for slot in _iter_slots(plan_patterns(histogram, capacity))]
    schema = pa.schema([(name, pa.int64()) for name in Slot._fields])
    slots = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
    ranked = number_rows(
        pieces_with_ids.select(row_id_col, "length", *order),
        [*order, row_id_col],
        by=["length"],
    )
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("position > first_rank AND position <= stop_rank")
        .withColumn("turn", expr("position - 1 - first_rank"))
        .selectExpr(
            row_id_col,
            "first_sequence + turn div repeats AS sequence_id",
            "first_offset + turn % repeats * length AS offset",
        )
    )
    return pieces_with_ids.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's unpadded ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (ids, piece) -> concat(ids, piece)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order, each to the least full sequences that have room for it.

    Each length splits at most one pattern and creates at most two new ones, so there are at most
    ``3 * capacity`` patterns. This bounds the size of the broadcast plan.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            runs = Counter(dict(shortest.runs)) + Counter([length])
            heapq.heappush(
                patterns,
                PackingPattern(shortest.used + length, tuple(runs.items()), n_assigned),
            )
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        # Only new sequences have room for the remaining pieces, so fill each before opening the next.
        max_repeats = capacity // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(repeats * length, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[Slot]:
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * pattern.count
            yield Slot(
                length,
                first_rank,
                assigned_counts[length],
                repeats,
                sequence_id,
                offset,
            )
            offset += repeats * length
        sequence_id += pattern.count
