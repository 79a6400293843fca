"""Tests for web archives: ZIP directory parsing, lossless round trips, and third-party packages."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.llm.made_up_corpus import LONG_TEXT
from tests.support import to_sorted_tuples
from tickerloom.llm.archive_reader import (
    find_packages,
    iter_index_entries,
    read_index,
    read_records,
)
from tickerloom.llm.archive_writer import write_archives
from tickerloom.llm.warc import format_record, parse_record
from tickerloom.llm.zip_directory import list_members

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a record boundary.
TEXT_WITH_ARCHIVE_MARKERS = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
PLAIN_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type:\r\n text/plain\r\nContent-Length: 2\r\n\r\n"
    b"hi\r\n\r\n"
)


def write_third_party_package(path, compression=zipfile.ZIP_STORED, indexed=True):
    """Write a third-party-style package: plain WARC, gzipped index, and numbers as strings."""
    entry = {
        "url": "urn:x",
        "offset": "7",
        "length": str(len(PLAIN_RECORD)),
        "filename": "a.warc",
    }
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", b"padding" + PLAIN_RECORD, compression)
        if indexed:
            lines = [b"!meta 0 {}\n", f"x) 2020 {json.dumps(entry)}".encode()]
            package.writestr(
                "indexes/index.cdx.gz", b"".join(map(gzip.compress, lines))
            )
    return str(path)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"a": b"first" * 50, "dir/é": b"", "c": bytes(range(256)) * 9000}
    with zipfile.ZipFile(stream := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06" + b"not the real end record" * 2
        for (name, content), compression in zip(
            contents.items(), (zipfile.ZIP_DEFLATED, 0, 0)
        ):
            package.writestr(name, content, compression)
    assert (b"PK\x06\x06" in stream.getvalue()) == zip64
    file = pa.BufferReader(stream.getvalue())
    assert {
        member.name: b"".join(member.chunks(file)) for member in list_members(file)
    } == contents


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    pages = [
        *[(1, "http://a.example/1", "same"), (9, "http://a.example/9", "same")] * 2,
        (2, None, None),
        (3, "http://a.example/a b\r\nWARC-Type: x", ""),
        (4, "http://b.example/", TEXT_WITH_ARCHIVE_MARKERS),
        (5, "http://b.example/long", LONG_TEXT),
        (None, "http://b.example/nameless", "same"),
    ]
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "0 AS digest", "0 AS payload"
    )
    packages_df = write_archives(pages_df, tmp_path.as_uri(), package_bytes=600)
    records_df = read_records(read_index(packages_df.union(packages_df))).selectExpr(
        "regexp_replace(record_id, 'uuid:.*', '')",
        "refers_to",
        "payload_bytes",
        "string(payload)",
        "digest_matches",
    )
    assert to_sorted_tuples(records_df) == [
        ("<urn:", None, 4, "same", True),
        *[("<urn:page:1>", "<urn:page:9>", 4, None, None)] * 2,
        ("<urn:page:2>", "<urn:page:3>", 0, None, None),
        ("<urn:page:3>", None, 0, "", True),
        (
            "<urn:page:4>",
            None,
            len(TEXT_WITH_ARCHIVE_MARKERS.encode()),
            TEXT_WITH_ARCHIVE_MARKERS,
            True,
        ),
        ("<urn:page:5>", None, len(LONG_TEXT), LONG_TEXT, True),
        *[("<urn:page:9>", None, 4, "same", True)] * 2,
    ]
    package_rows = packages_df.collect()
    assert len(package_rows) > 2 and sum(row.n_records for row in package_rows) == len(
        pages
    )
    with zipfile.ZipFile(package_rows[0].path.removeprefix("file://")) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == "sha256:"
                + hashlib.sha256(package.read(resource["path"])).hexdigest()
            )


def test_index_filter_selects_records_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, f"http://a.example/{n}", "tiny") for n in range(20)], PAGE_SCHEMA
    )
    index_df = read_index(write_archives(pages_df, str(tmp_path), min_revisit_bytes=5))
    (record,) = read_records(index_df.filter("url = 'http://a.example/7'")).collect()
    assert (record.record_type, record.record_id, record.payload) == (
        "response",
        "<urn:page:7>",
        b"tiny",
    )


def test_empty_input_and_null_path_return_no_records(spark, tmp_path):
    packages_df = write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    with_null_path_df = packages_df.union(
        spark.createDataFrame([(None, 0)], packages_df.schema)
    )
    assert not read_records(read_index(with_null_path_df)).collect()


def test_reads_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "an other.wacz")
    (record,) = read_records(read_index(find_packages(spark, str(tmp_path)))).collect()
    assert (record.record_type, record.content_type, record.payload) == (
        "resource",
        "text/plain",
        b"hi",
    )


def test_unreadable_packages_raise_descriptive_errors(tmp_path):
    with pytest.raises(ValueError, match=r"a\.wacz: a\.warc is not among its stored"):
        list(
            iter_index_entries(
                write_third_party_package(tmp_path / "a.wacz", zipfile.ZIP_DEFLATED)
            )
        )
    with pytest.raises(ValueError, match="no index"):
        list(
            iter_index_entries(
                write_third_party_package(tmp_path / "b.wacz", indexed=False)
            )
        )
    # Truncate the file to simulate corruption.
    (tmp_path / "c.wacz").write_bytes((tmp_path / "a.wacz").read_bytes()[:-5])
    with pytest.raises(ValueError, match="damaged ZIP"):
        list(iter_index_entries(str(tmp_path / "c.wacz")))


@pytest.mark.parametrize(
    "stored", [PLAIN_RECORD[:-5], b"junk", format_record({}, b"block", 1)[:-3]]
)
def test_rejects_corrupt_records(stored):
    with pytest.raises(ValueError):
        parse_record(stored)


def test_writes_archives_through_viewfs_mount(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri())
    pages_df = spark.createDataFrame(
        [(1, "http://a.example", TEXT_WITH_ARCHIVE_MARKERS)], PAGE_SCHEMA
    )
    packages_df = write_archives(pages_df, "viewfs://archives/mounted/a")
    (record,) = read_records(read_index(packages_df)).collect()
    assert record.payload == TEXT_WITH_ARCHIVE_MARKERS.encode() and list(
        tmp_path.glob("a/*.wacz")
    )
