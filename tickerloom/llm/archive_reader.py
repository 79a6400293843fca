"""Read WARC records from ZIP-packaged web archives (WACZ) without extracting them.

``read_index`` parses each package's ZIP directory and CDXJ indexes into a table of byte ranges,
which callers can filter. ``read_records`` then distributes the ranges across the cluster and
fetches only those bytes, so a single large package is read by many tasks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.warc import RECORD_SCHEMA, resolve_uri, parse_record
from tickerloom.llm.zip_directory import GZIP, STORED, inflate, list_members

INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Offsets are bucketed by this size; a package's records in one bucket go to the same task.
MAX_REQUEST_BYTES = 2 << 20
# Records separated by at most this many bytes are coalesced into one range request.
MAX_GAP_BYTES = 64 << 10
BATCH_ROWS = 2048
BATCH_BYTES = 8 << 20


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each ``.wacz`` under ``folder``, for archives with no package list."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return every indexed record of the packages at ``path``, with its byte range in the package.

    Null paths are dropped, duplicate paths are read once, and other columns are ignored. Empty
    input returns no rows. Reading fails with an error naming the package if it is corrupt, has no
    index, or indexes a WARC file that is missing or ZIP-compressed.
    """
    paths_df = _repartition_for_io(
        packages_df.select("path").dropna().distinct(), "path"
    )
    return paths_df.mapInArrow(_read_index_batches, from_arrow_schema(INDEX_SCHEMA))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record at each row's ``path``, ``offset`` and ``length`` using ``parse_record``.

    Records are never truncated, and duplicate rows produce duplicate records. Rows with a null in
    any of the three columns are dropped; other columns are ignored. A corrupt record is an error.
    """
    ranges_df = index_df.select("path", "offset", "length").dropna()
    return (
        _repartition_for_io(ranges_df, "path", expr(f"offset div {MAX_REQUEST_BYTES}"))
        .sortWithinPartitions("path", "offset")
        .mapInArrow(_read_record_batches, from_arrow_schema(RECORD_SCHEMA))
    )


def _repartition_for_io(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Use an explicit partition count: AQE would size by these rows, not the bytes to be read."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, xxhash64(*keys))


@contextmanager
def _open_input_file(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_uri(uri)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except (ValueError, zlib.error) as error:
        raise ValueError(f"cannot read {uri}: {error}") from error


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return _to_record_batches(
        (entry for path in paths for entry in iter_index_entries(path)), INDEX_SCHEMA
    )


def iter_index_entries(path: str) -> Iterator[dict]:
    """Stream the ``read_index`` rows for one package from its index files."""
    with _open_input_file(path) as file:
        members = list(list_members(file))
        warc_offsets = {
            member.name.removeprefix("archive/"): member.data_offset(file)
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
        if not indexes:
            raise ValueError("it has no index")
        for index in indexes:
            chunks = index.chunks(file)
            for line in _lines(
                inflate(chunks, GZIP) if index.name.endswith(".gz") else chunks
            ):
                _, timestamp, fields = line.split(" ", 2)
                entry = json.loads(fields)
                if entry["filename"] not in warc_offsets:
                    raise ValueError(
                        f"{entry['filename']} is not among its stored WARC files"
                    )
                yield {
                    "path": path,
                    "url": entry.get("url"),
                    "timestamp": timestamp,
                    "mime": entry.get("mime"),
                    "offset": warc_offsets[entry["filename"]] + int(entry["offset"]),
                    "length": int(entry["length"]),
                }


def _lines(chunks: Iterable[bytes]) -> Iterator[str]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line.decode()
            for line in lines
            if line.strip() and not line.startswith(b"!meta ")
        )
    if partial_line.strip():
        yield partial_line.decode()


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, path_rows in groupby(rows, itemgetter(0)):
            with _open_input_file(path) as file:
                for group in _coalesce_ranges(
                    (offset, offset + length) for _, offset, length in path_rows
                ):
                    base_offset = group[0][0]
                    data = file.read_at(
                        max(stop for _, stop in group) - base_offset, base_offset
                    )
                    for start, stop in group:
                        yield parse_record(
                            data[start - base_offset : stop - base_offset]
                        )

    return _to_record_batches(iter_records(), RECORD_SCHEMA)


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted, nearby byte ranges so that each group can be fetched in one request."""
    group = []
    for start, stop in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or stop - group[0][0] > BATCH_BYTES
        ):
            yield group
            group = []
        group.append((start, stop))
    yield group


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"")
        if len(buffer) >= BATCH_ROWS or n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
