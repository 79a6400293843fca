"""Apply vectorized Arrow and NumPy functions to text columns in slices of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tickerloom.operators.shape import evaluate_once

SLICE_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing same-named columns and keeping all others."""
    temp_name = f"_{uuid4().hex}"
    rows = rows.withColumn(temp_name, evaluate_once(struct_col))
    fields = {
        name: col(temp_name)[name] for name in rows.schema[temp_name].dataType.names
    }
    return rows.withColumns(fields).drop(temp_name)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the inputs as Arrow arrays.

    Only the input columns leave the JVM. They are sliced by the size of the first input, so memory
    use scales with ``SLICE_BYTES`` or the largest single value, not the partition size. The
    session's Arrow batch size limit is also set to ``SLICE_BYTES`` unless already configured.
    """
    conf = rows.sparkSession.conf
    conf.set(BATCH_BYTES_CONFIG_KEY, conf.get(BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES)))
    return_type = StructType.fromDDL(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, return_type.names)
                for arrays in results
            ]
        )

    return with_struct_fields(rows, arrow_udf(compute_batch, return_type)(*inputs))


def iter_slices(values: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` or ``SLICE_BYTES`` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // (size or SLICE_BYTES))) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    offsets = sizes_to_offsets(
        segment_sums(is_word, tokens.offsets.to_numpy(), np.int64)
    )
    return TokenizedTexts(encoded.dictionary, indices[is_word], offsets)
