"""Read and write WARC 1.1 archives of web pages, deduplicating payloads with revisit records.

Each task streams its pages into its own archives, one gzip member per record, which allows random access by offset.
Archives are written atomically, and only those written by successful tasks are returned.
"""

import base64
import gzip
import hashlib
import itertools
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)

from shortlens import storage
from shortlens.llm.blocks import BLOCK_BYTES, Columns, iter_block_slices, map_batches
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize
from shortlens.session import shuffle_partitions
from shortlens.sources.files import open_file, write_file

RESPONSE, REVISIT = "response", "revisit"

_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, page_id long, url string, "
    "captured_at string, payload_digest string, refers_to_record string, stored_bytes long, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 14
_RECORDS_PER_BATCH = 4096


class DamagedArchive(ValueError):
    """Raised when an archive is truncated or its content does not match its headers."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the ``archive`` paths.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages with identical payloads, the one
    with the highest id is written as a response and the rest as revisits. Rows tied for that id are all responses, and
    null ids sort lowest. Null ids and URLs are omitted from the header. Spaces, control characters and non-ASCII
    characters in URLs are percent-encoded.

    Record timestamps come from the string column ``captured_at``, falling back to the argument if it is missing or
    null. A task rolls over to a new archive after ``archive_bytes``. Failed tasks may leave orphaned files in
    ``output_dir``, which are not included in the result.
    """
    output_dir = storage.qualify_path(pages.sparkSession, output_dir)
    page_date = (
        col("captured_at") if ("captured_at", "string") in pages.dtypes else lit(None)
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(
            when(page_date.rlike(r"^\d{4}[-\d:T.]*Z\z"), page_date), lit(captured_at)
        ).alias("date"),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("payload"),
    ).withColumn("id", md5(to_json(struct("page_id", "url", "date", "digest"))))
    duplicate_payloads = (
        captures.groupBy("digest")
        .agg(
            F.max(struct("page_id", "id", "url", "date")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    records = lookup_join(
        captures, materialize(duplicate_payloads, "repeated-payloads"), "digest", ["id"]
    )

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for block in iter_block_slices(batch["payload"])
            for row in batch[block].to_pylist()
        )
        members = (
            gzip.compress(_serialize_record(row), compresslevel=3, mtime=0)
            for row in rows
        )
        for first_member in members:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            write_file(
                path,
                _take_until_size(
                    itertools.chain([first_member], members), archive_bytes
                ),
            )
            yield [[path]]

    return materialize(
        map_batches(records, write_records, "archive string"), "archives"
    )


def _take_until_size(members: Iterator[bytes], remaining_bytes: int) -> Iterator[bytes]:
    for member in members:
        yield member
        remaining_bytes -= len(member)
        if remaining_bytes <= 0:
            return


def _serialize_record(row: dict) -> bytes:
    def encode_uri(url: str | None) -> str | None:
        return url and quote(url, safe=string.punctuation)

    original = row["original"]
    is_revisit = original is not None and original["page_id"] != row["page_id"]
    block = _HTTP_HEADER_TEMPLATE % len(row["payload"]) + (
        b"" if is_revisit else row["payload"]
    )
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{uuid.UUID(row['id'], version=3).urn}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": encode_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.UUID(original['id'], version=3).urn}>",
            "WARC-Refers-To-Target-URI": encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives at the qualified paths in ``archive``, returning one row per response or revisit record.

    Each row contains the record's location (``archive``, ``offset``, ``length``), ``record_id``, ``record_type``,
    ``page_id``, ``url``, ``captured_at``, base32 SHA-1 ``payload_digest`` and ``refers_to_record``, plus its stored
    ``payload`` and that payload's size in ``stored_bytes``. The payload is null if ``payloads`` is false. Every payload
    is verified against its digest, and the job fails with :class:`DamagedArchive` rather than dropping a record.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for *fields, payload in _read_records(path):
                rows.append((*fields, len(payload), payload if payloads else None))
                buffered_bytes += len(payload) * payloads
                if buffered_bytes >= BLOCK_BYTES or len(rows) >= _RECORDS_PER_BATCH:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(shuffle_partitions(archives.sparkSession), "archive")
    )
    return map_batches(paths.distinct(), read_records, _RECORD_SCHEMA)


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError("the last record is cut short")
            parts.append(decompressor.decompress(chunk))
        buffer = decompressor.unused_data
        end = file.tell() - len(buffer)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _read_records(path: str) -> Iterator[tuple]:
    with open_file(path) as file:
        try:
            for offset, length, record in _iter_gzip_members(file):
                if fields := _parse_record(record):
                    yield path, offset, length, *fields
        except (ValueError, KeyError, zlib.error) as error:
            raise DamagedArchive(f"{path}: {error}") from error


def _parse_record(record: bytes) -> tuple | None:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("a gzip member is not one WARC record")
    if headers["warc-type"] not in (RESPONSE, REVISIT):
        return None
    payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers["warc-type"] == RESPONSE:
        expected_digest = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError("a payload does not match its digest")
    page_id = headers.get("warc-page-id", "")
    return (
        headers["warc-record-id"],
        headers["warc-type"],
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        headers.get("warc-target-uri"),
        headers["warc-date"],
        digest,
        headers.get("warc-refers-to"),
        payload,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` (the full payload size) and, for revisits, ``refers_to`` (the referenced page id).

    Both are null for a revisit whose response is missing from ``records``. The input is scanned more than once.
    """
    responses = (
        records.filter(col("record_type") == RESPONSE)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("stored_bytes").alias("payload_bytes"),
        )
    )
    resolved = lookup_join(
        records.drop("refers_to", "payload_bytes"),
        responses,
        "refers_to_record",
        ["archive", "offset"],
    )
    response_size = when(col("record_type") == RESPONSE, col("stored_bytes"))
    return resolved.withColumn(
        "payload_bytes", coalesce(response_size, "payload_bytes")
    )
