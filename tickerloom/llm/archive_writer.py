"""Write web pages to ZIP-packaged web archives (WACZ), deduplicating identical payloads.

Each task writes its own uniquely named packages, and only those in the committed package list are
valid. Retrying a task after an executor failure therefore does not duplicate records.
"""

import hashlib
import json
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, unhex, when

from tickerloom.llm.warc import (
    RESPONSE,
    REVISIT,
    format_record,
    resolve_uri,
    format_sha1_digest,
)
from tickerloom.operators.joins import join_salted
from tickerloom.storage import create_and_resolve_folder, scratch_scope, write_table

PACKAGE_BYTES = 1 << 30
# Cap the records per package because its index is sorted in memory.
PACKAGE_RECORDS = 200_000
GZIP_LEVEL = 1
WARC_NAME = "data.warc.gz"
PAGE_URN = "urn:page:"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All pages"}


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write each row's ``html`` as a WARC record under ``folder``; return the stored package list.

    The list has ``path`` and ``n_records`` columns. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes a response
    record and the others become revisit records referring to it. Record IDs are ``<urn:page:ID>``.
    A null html becomes an empty payload, a null url becomes ``about:blank``, and a page with a null
    ID becomes a response with a random record ID. Duplicate rows are all written, payloads are
    never truncated, empty input writes no packages, and other columns are ignored.
    """
    payloads_df = pages_df.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    ).withColumn("digest", unhex(sha1("payload")))
    originals_df = payloads_df.groupBy("digest").agg(
        count("*").alias("n_rows"), F.max("page_id").alias("original")
    )
    is_revisit = (col("page_id") < col("original")) & (
        length("payload") >= min_revisit_bytes
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    # Tasks bypass Hadoop when writing, so resolve the folder to the location Spark would use.
    folder = create_and_resolve_folder(pages_df.sparkSession, folder).removeprefix(
        "file:"
    )
    writer = _WaczWriter(folder, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", package_bytes)
    with scratch_scope(pages_df.sparkSession):
        records_df = join_salted(
            payloads_df, originals_df, ["digest"], spread=["page_id", "url"]
        ).select(
            *payloads_df.columns, when(is_revisit, col("original")).alias("refers_to")
        )
        packages_df = records_df.mapInArrow(
            writer.write_all, "path string, n_records long"
        )
        return write_table(packages_df, f"{folder}/packages-{uuid4().hex}")


@dataclass(frozen=True)
class _WaczWriter:
    folder: str
    date: str
    package_bytes: int

    def write_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in pages:
            uri = f"{self.folder}/{uuid4().hex}.wacz"
            file_system, path = resolve_uri(uri)
            file_system.create_dir(path.rpartition("/")[0])
            with (
                file_system.open_output_stream(path, buffer_size=1 << 20) as stream,
                zipfile.ZipFile(stream, "w") as package,
            ):
                n_records = self._fill(package, chain([first_page], pages))
            yield pa.record_batch({"path": [uri], "n_records": [n_records]})

    def _fill(self, package: zipfile.ZipFile, pages: Iterator[dict]) -> int:
        """Write pages until the package is full, then add its index, page list and manifest."""
        index = []
        page_list = [json.dumps(PAGE_LIST_HEADER)]
        offset = 0
        checksum = hashlib.sha256()
        timestamp = re.sub(r"\D", "", self.date)
        with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as member:
            for page in pages:
                url = re.sub(
                    r"[\s\x00-\x1f]",
                    lambda match: quote(match[0]),
                    page["url"] or "about:blank",
                )
                digest = format_sha1_digest(page["digest"])
                record = self._record(page, url, digest)
                entry = {
                    "url": url,
                    "mime": (
                        "text/html" if page["refers_to"] is None else "warc/revisit"
                    ),
                    "status": "200",
                    "digest": digest,
                    "length": len(record),
                    "offset": offset,
                    "filename": WARC_NAME,
                }
                index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}")
                page_list.append(json.dumps({"url": url, "ts": self.date}))
                checksum.update(record)
                offset += member.write(record)
                if offset >= self.package_bytes or len(index) >= PACKAGE_RECORDS:
                    break
        resources = [
            _build_resource_entry(f"archive/{WARC_NAME}", checksum.hexdigest(), offset)
        ]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index)),
            ("pages/pages.jsonl", page_list),
        ):
            content = "".join(f"{line}\n" for line in lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED, GZIP_LEVEL)
            resources.append(
                _build_resource_entry(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
        return len(index)

    def _record(self, page: dict, url: str, digest: str) -> bytes:
        record_id = (
            uuid4().urn if page["page_id"] is None else f"{PAGE_URN}{page['page_id']}"
        )
        headers = {
            "WARC-Type": RESPONSE,
            "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = HTTP_HEADER_TEMPLATE % len(page["payload"])
        if page["refers_to"] is None:
            return format_record(headers, http_header + page["payload"], GZIP_LEVEL)
        headers |= {
            "WARC-Type": REVISIT,
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{page['refers_to']}>",
        }
        return format_record(headers, http_header, GZIP_LEVEL)


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (reversed host), the index lookup key used by replay tools."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
