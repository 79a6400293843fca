"""Locate the members of a ZIP or ZIP64 archive by reading only its directory records."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20
# zlib wbits values for a raw deflate stream and a gzip member.
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            offset < 0
            or not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"damaged ZIP file: no {self.signature!r} record where one belongs"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record layouts. Unused fields are skipped as padding.
_END_OF_CENTRAL_DIR = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_CENTRAL_DIR_HEADER = _RecordFormat(b"PK\x01\x02", "<10xH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1


class ZipMember(NamedTuple):
    """An entry in a ZIP archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the data. The local and central headers can differ in length."""
        header = file.read_at(_LOCAL_FILE_HEADER.size, self.header_offset)
        return self.header_offset + len(header) + sum(_LOCAL_FILE_HEADER.parse(header))

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} has the unsupported compression method {self.method}"
            )
        start = self.data_offset(file)
        stop = start + self.size
        raw_chunks = (
            file.read_at(min(CHUNK_BYTES, stop - offset), offset)
            for offset in range(start, stop, CHUNK_BYTES)
        )
        return raw_chunks if self.method == STORED else inflate(raw_chunks, RAW_DEFLATE)


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    directory = file.read_at(*_locate_central_directory(file))
    pos = 0
    while pos < len(directory):
        method, size, uncompressed_size, name_len, extra_len, comment_len, offset = (
            _CENTRAL_DIR_HEADER.parse(directory, pos)
        )
        name_pos = pos + _CENTRAL_DIR_HEADER.size
        extra_pos = name_pos + name_len
        zip64_values = _parse_zip64_extra(directory[extra_pos : extra_pos + extra_len])
        _, size, offset = [
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (uncompressed_size, size, offset)
        ]
        yield ZipMember(
            directory[name_pos:extra_pos].decode(errors="replace"), method, size, offset
        )
        pos = extra_pos + extra_len + comment_len


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("compressed data ends too early")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_len = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_CENTRAL_DIR.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    pos = tail.rfind(
        _END_OF_CENTRAL_DIR.signature,
        0,
        tail_len - _END_OF_CENTRAL_DIR.size + len(_END_OF_CENTRAL_DIR.signature),
    )
    while (
        pos + _END_OF_CENTRAL_DIR.size + _END_OF_CENTRAL_DIR.parse(tail, pos)[-1]
        != tail_len
    ):
        pos = tail.rfind(_END_OF_CENTRAL_DIR.signature, 0, pos)
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        (end_offset,) = _ZIP64_LOCATOR.parse(tail, locator_pos)
        return _ZIP64_END_OF_CENTRAL_DIR.parse(
            file.read_at(_ZIP64_END_OF_CENTRAL_DIR.size, end_offset)
        )
    return _END_OF_CENTRAL_DIR.parse(tail, pos)[:2]


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values that replace an entry's overflowed 32-bit fields, in field order."""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
