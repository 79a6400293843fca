"""Serialize and parse individual WARC 1.1 records."""

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Mapping

import pyarrow as pa
from pyarrow import fs

from tickerloom.llm.zip_directory import GZIP, inflate

RESPONSE, REVISIT = "response", "revisit"
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "digest_matches": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def format_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so that it can be read independently."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    return zlib.compress(
        b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE]), level, GZIP
    )


def parse_record(data: bytes) -> dict:
    """Parse a gzipped or uncompressed record into the fields of ``RECORD_SCHEMA``.

    The payload is the raw HTTP body, or the entire block for a non-HTTP record. Revisit records
    have no payload, so their ``payload_bytes`` comes from the HTTP Content-Length header.
    """
    record = b"".join(inflate([data], GZIP)) if data.startswith(GZIP_MAGIC) else data
    headers, body = _split_headers(record)
    length = _parse_content_length(headers)
    if not record.startswith(b"WARC/") or length is None or length > len(body):
        raise ValueError("not a whole WARC record")
    content_headers, payload = headers, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        content_headers, payload = _split_headers(payload)
    is_revisit = headers.get("warc-type") == REVISIT
    digest = headers.get("warc-payload-digest")
    can_verify = not is_revisit and re.fullmatch("sha1:[A-Z2-7]{32}", digest or "")
    matches = (
        digest == format_sha1_digest(hashlib.sha1(payload).digest())
        if can_verify
        else None
    )
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "content_type": content_headers.get("content-type"),
        "payload_digest": digest,
        "digest_matches": matches,
        "payload_bytes": (
            _parse_content_length(content_headers) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use on executors."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers, keyed by lowercase name, and body. Skips the start line."""
    header_bytes, _, body = message.partition(BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if raw_length.isdecimal() else None
