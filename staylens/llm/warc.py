"""Build, index, read and write WARC 1.1 records and files.

A records DataFrame has two binary columns. ``head`` is everything before the payload, byte for byte: the WARC header
and, if the record contains an HTTP message, the HTTP header. ``payload`` is the rest of the record's content block.
"""

import gzip
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import batches
from staylens.llm.batches import Columns
from staylens.runtime import materialize
from staylens.sources import files

BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**14
_RECORDS_PER_BATCH = 256
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def payload_digest() -> Column:
    """Return the SHA-256 of ``payload`` as lowercase hex."""
    return F.sha2("payload", 256)


def header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), BLANK_LINE.decode(), 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Build a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns two DataFrames, one with (``head``, ``digest``) and one with ``payload``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response, and
    the others become revisit records that refer to it and have no payload. This shuffles digests, not payloads.

    Null HTML becomes an empty payload, a null or empty URL becomes ``urn:page:<id>``, and pages are never truncated.
    Rows with a null ID are dropped, duplicate rows produce one record, and other columns are ignored.
    """
    uri = F.coalesce(
        F.nullif("url", F.lit("")), F.format_string("urn:page:%s", "page_id")
    )
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    pages = pages.filter("page_id IS NOT NULL").select(
        "page_id",
        uri.alias("uri"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    metadata = pages.select(
        "page_id",
        "uri",
        F.length("payload").alias("size"),
        payload_digest().alias("digest"),
    )
    metadata = materialize(
        metadata.distinct().withColumn(
            "record_id", _record_id("page_id", "uri", "digest")
        )
    )
    by_digest = metadata.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.expr("min(struct(page_id, record_id, uri)) AS original"),
        F.expr("count(*) AS pages"),
    )
    with_originals = metadata.join(
        materialize(originals.filter("pages > 1")), "digest", "left"
    )
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    heads = with_originals.select(
        _build_head(is_revisit, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("head"),
        F.when(~is_revisit & (F.col("size") > 0), F.col("digest")).alias("digest"),
    )
    return heads, pages.select("payload")


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes the same record."""
    hex_digest = F.md5(F.concat_ws(" ", *key_cols))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_head(is_revisit: Column, date: str) -> Column:
    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
            for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))

    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(format_header("WARC/1.1", fields), http_header).cast("binary")


def index_records(records: DataFrame) -> DataFrame:
    """Return each record's metadata, with the payload size and digest of revisits resolved from their originals.

    ``refers_to`` is the original's ``page_id``. All three are null for a revisit whose original is missing.
    """
    index = materialize(
        records.select(
            header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest().alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Target-URI").alias("uri"),
            header_field("WARC-Refers-To").alias("original_id"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = index.filter(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS original_id",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to",
    )
    revisits = index.filter(is_revisit).drop(
        "payload_bytes", "payload_digest", "refers_to"
    )
    resolved = revisits.join(
        materialize(originals.dropDuplicates(["original_id"])), "original_id", "left"
    )
    return non_revisits.unionByName(resolved).drop("original_id")


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 5000, level: int = 6
) -> None:
    """Write a new directory of ``.warc.gz`` files with one gzip member per record.

    Uses Spark's text writer, so a failed task leaves no partial output. The writer appends a line separator to each
    row, so the separator is used as the last byte of the gzip member.
    """

    def compress(batch: pa.RecordBatch) -> Columns:
        members = (
            gzip.compress(record, level, mtime=0)
            for record in batch["record"].to_pylist()
        )
        # A member ends with the high byte of its uncompressed size, which is 0 below 16 MB. Larger members are
        # followed by an empty member so that the last byte is still 0.
        return [
            [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in members
            ]
        ]

    serialized = records.select(
        F.concat("head", F.coalesce("payload", F.lit(b"")), F.lit(BLANK_LINE)).alias(
            "record"
        )
    )
    members = batches.map_slices(serialized, compress, "member binary")
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in files.list_names(records.sparkSession, output_dir, prefix="part-"):
        path = posixpath.join(output_dir, name)
        files.rename(records.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files at ``path``. Corrupt or truncated files raise an error.

    A task holds one raw file in memory and decompresses and parses it a few records at a time.
    """

    def parse_files(slices: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        contents = (
            memoryview(content.as_buffer())
            for batch in slices
            for content in batch["content"]
        )
        records = (record for content in contents for record in split_records(content))
        return batches.rows_to_column_batches(records, _RECORDS_PER_BATCH)

    raw_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return batches.map_partitions(
        raw_files.select("content"), parse_files, "head binary, payload binary"
    )


def split_records(content: bytes | memoryview) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) for each record in the content of a plain or gzipped WARC file."""
    chunks = (
        content[start : start + _READ_BYTES]
        for start in range(0, len(content), _READ_BYTES)
    )
    buffer = bytearray()
    for chunk in (
        _decompress_gzip(chunks) if bytes(content[:2]) == _GZIP_MAGIC else chunks
    ):
        buffer += chunk
        while record := _pop_record(buffer):
            yield record
    if buffer:
        raise ValueError("the WARC file ends inside a record")


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = None
    for chunk in chunks:
        while len(chunk):
            decompressor = decompressor or zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("the WARC file ends inside a gzip member")


def _pop_record(buffer: bytearray) -> tuple[bytes, bytes] | None:
    """Remove and return the first record in ``buffer``, or return None if it is incomplete."""
    header_end = buffer.find(BLANK_LINE)
    if header_end < 0:
        return None
    length_match = _CONTENT_LENGTH.search(buffer, 0, header_end)
    if not (buffer.startswith(b"WARC/") and length_match):
        raise ValueError(f"not a WARC header: {bytes(buffer[:40])!r}")
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(length_match[1])
    if len(buffer) < block_end + len(BLANK_LINE):
        return None
    if not buffer.startswith(BLANK_LINE, block_end):
        raise ValueError("a WARC record does not end where its Content-Length says")
    http_end = (
        buffer.find(BLANK_LINE, block_start, block_end)
        if _HTTP_CONTENT_TYPE.search(buffer, 0, header_end)
        else -1
    )
    payload_start = block_start if http_end < 0 else http_end + len(BLANK_LINE)
    record = bytes(buffer[:payload_start]), bytes(buffer[payload_start:block_end])
    del buffer[: block_end + len(BLANK_LINE)]
    return record
