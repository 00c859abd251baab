"""Tests for byte-exact WARC round trips through the archive and files. All pages and records are synthetic."""

import gzip
import hashlib
import zlib
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylens.llm import warc
from staylens.llm.archive import Archive
from staylens.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_warc_record(
    record_type: bytes, block: bytes, extra_headers: bytes = b""
) -> bytes:
    return b"WARC/1.0\r\nwarc-type:  %b\r\n%bcontent-length: %d\r\n\r\n%b\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


HTTP_CONTENT_TYPE_HEADER = b"Content-Type: application/http;msgtype=response\r\n"
THIRD_PARTY_RECORDS = [
    make_warc_record(b"warcinfo", b"software: none\r\n\r\nmore"),
    make_warc_record(
        b"response",
        b"HTTP/1.0 200 OK\r\nA: 1\r\n\r\n\xff\x00\r\n\r\nWARC/1.0",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_warc_record(
        b"response",
        b"HTTP/1.1 404 Gone\r\nB: \xe9\r\n\r\n\xff\x00\r\n\r\nWARC/1.0",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_warc_record(b"revisit", b"", b"WARC-Refers-To: <urn:elsewhere>\r\n"),
]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "\r\n\r\nWARC/1.1\r\n" * 1_300_000
    pages = [
        (5, "http://a/", large_html),
        (2, "http://b/ x\r\nWARC-Type: revisit", large_html),
        *[(9, None, large_html)] * 2,
    ]
    pages += [
        (3, "", small_html),
        (4, "http://c/", small_html),
        (6, "http://d/", None),
        (7, "http://d/", ""),
    ]
    pages += [(8, "http://e/", huge_html)]
    pages_df = create_local_df(
        spark,
        [*pages, (None, "http://f/", large_html)],
        "page_id long, url string, html string",
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add_parts(
        *warc.build_page_records(
            with_conflicting_columns(pages_df), datetime(2024, 5, 6, 7, 8, 9)
        )
    )
    warc.write_warc(archive.records(), str(tmp_path / "files"))

    index_df = warc.index_records(warc.read_warc(spark, str(tmp_path / "files")))
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert collect_sorted_tuples(
        index_df, "page_id", "payload_bytes", "payload_digest"
    ) == [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in sorted(payloads.items())
    ]
    assert collect_sorted_tuples(index_df, "page_id", "record_type", "refers_to") == [
        (page_id, "revisit", 2) if page_id in (5, 9) else (page_id, "response", None)
        for page_id in sorted(payloads)
    ]
    assert {(2, "http://b/%20x%0D%0AWARC-Type:%20revisit"), (9, "urn:page:9")} < set(
        collect_sorted_tuples(index_df, "page_id", "uri")
    )
    assert archive.table("payloads").count() == 3

    gzip_members = []
    for remaining in (
        path.read_bytes() for path in (tmp_path / "files").glob("*.warc.gz")
    ):
        while remaining:
            decompressor = zlib.decompressobj(31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    records = list(filter(None, gzip_members))
    assert (
        len(records) == len(payloads)
        and sum(large_html.encode() in record for record in records) == 1
    )
    assert all(
        record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in record
        for record in records
    )


def test_third_party_records_round_trip_and_payloads_deduplicate_across_crawls(
    spark, tmp_path
):
    (tmp_path / "first.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    assert archive.records().isEmpty()
    for name in ("first.warc", "second.warc.gz"):
        archive.add(warc.read_warc(spark, str(tmp_path / name)))
        assert archive.table("payloads").count() == 2
    rebuilt = [
        header + payload + b"\r\n\r\n"
        for header, payload in archive.records().collect()
    ]
    assert sorted(rebuilt) == sorted(THIRD_PARTY_RECORDS * 2)
    revisits_df = warc.index_records(archive.records()).filter(
        "record_type = 'revisit'"
    )
    assert (
        collect_sorted_tuples(revisits_df, "payload_bytes", "refers_to")
        == [(None, None)] * 2
    )


@pytest.mark.parametrize(
    ("stored", "message"),
    [(b"wanted", "does not match"), (b"altered", "not in the archive")],
)
def test_corrupt_archive_raises(spark, tmp_path, stored, message):
    pq.write_table(
        pa.table(
            {"head": [b"head"], "digest": [hashlib.sha256(b"wanted").hexdigest()]}
        ),
        tmp_path / "heads",
    )
    payloads = pa.table(
        {"digest": [hashlib.sha256(stored).hexdigest()], "payload": [b"altered"]}
    )
    pq.write_table(payloads, tmp_path / "payloads")
    with pytest.raises(Exception, match=message):
        Archive(spark, str(tmp_path)).records().collect()


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[0][:-1],
        gzip.compress(THIRD_PARTY_RECORDS[0], mtime=0)[:-3],
        THIRD_PARTY_RECORDS[0].replace(b"more", b"much more"),
        b"<html>\r\n\r\n",
    ],
    ids=["cut record", "cut member", "wrong length", "no header"],
)
def test_corrupt_file_raises(content):
    with pytest.raises(ValueError, match="WARC"):
        list(warc.split_records(content))
