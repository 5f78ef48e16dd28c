"""Web archives (WARC): writing pages as records and reading them back.

Every record is a gzip member of its own, so an archive can be read from any
record on. Archives are written by Spark as files of a bounded size; the reader
goes through one sequentially, inflating as it goes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.llm.batches import fresh_name
from centrik.session import new_run_dir
from centrik.sources.tables import read_table

ARCHIVE_BYTES = 16 << 20
READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"
NO_ID = "none"  # stands for the id in the URN of a page without one
WRITTEN = "1970-01-01T00:00:00Z"  # pages carry no capture time; archives stay reproducible


@dataclass
class Record:
    """One archived record: its named fields and its content block."""

    fields: dict[str, str]
    block: bytes


class DamagedArchive(ValueError):
    """An archive that ends early, has a wrong length or a wrong digest."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_urn(page_id: int | None) -> str:
    return f"{PAGE_URN}{NO_ID if page_id is None else page_id}"


def _page_of(record_id: str) -> int | None:
    name = record_id.removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return None if name == NO_ID else int(name)


def _page_uri(url: str | None, page_id: int | None) -> str:
    return re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url) if url else _page_urn(page_id)


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record of a page, or a revisit record without its payload if
    another page has the same; as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_page_urn(page_id)}>"),
        ("WARC-Date", WRITTEN),
        ("WARC-Target-URI", _page_uri(url, page_id)),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[4:4] = [("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode() + block + b"\r\n\r\n") + deflate.flush()


def _members(archive: bytes) -> Iterator[Iterator[bytes]]:
    """The inflated content of each gzip member, in parts."""
    view, at = memoryview(archive), 0
    while at < len(view):
        inflate = zlib.decompressobj(31)

        def parts() -> Iterator[bytes]:
            nonlocal at
            while not inflate.eof:
                data = view[at : at + READ_BYTES]
                if not len(data):
                    raise DamagedArchive("the archive ends within a record")
                at += len(data)
                part = inflate.decompress(data)
                at -= len(inflate.unused_data)
                yield part

        yield parts()


def read_records(archive: bytes) -> Iterator[Record]:
    """Records of an archive in order.

    The content length frames each block; a digest that does not fit, missing
    or additional bytes raise DamagedArchive. Members without content, which
    pad an archive, are passed over.
    """
    for parts in _members(archive):
        buffer = bytearray()
        for part in parts:
            buffer += part
            if b"\r\n\r\n" in buffer:
                break
        if not buffer:
            continue
        head, gap, rest = bytes(buffer).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not gap or not version.startswith("WARC/"):
            raise DamagedArchive("a record does not begin with its version and fields")
        fields = dict(line.split(": ", 1) for line in lines)
        block = bytearray(rest)
        for part in parts:
            block += part
        length = int(fields["Content-Length"])
        if block[length:] != b"\r\n\r\n":
            raise DamagedArchive(f"{fields.get('WARC-Record-ID')}: the block has another length than the record says")
        del block[length:]
        record = Record(fields, bytes(block))
        _verify(record)
        yield record


def _verify(record: Record) -> None:
    name = record.fields.get("WARC-Record-ID")
    if record.fields["WARC-Block-Digest"] != f"sha1:{payload_digest(record.block)}":
        raise DamagedArchive(f"{name}: the block has another digest than the record says")
    if record.fields["WARC-Type"] == "response":
        payload = record.block.partition(b"\r\n\r\n")[2]
        if record.fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
            raise DamagedArchive(f"{name}: the payload has another digest than the record says")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds `refers_to`: the smallest page id with the same payload of at least
    `least_bytes` bytes, for all pages but that one; else null.

    Only digests that occur more than once are joined back, and a digest that
    very many pages share is split by adaptive skew handling.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = fresh_name(pages, "payload_sha2")
    marked = pages.withColumn(digest, F.when(F.length(payload) >= least_bytes, F.sha2(payload, 256)))
    first = (
        marked.where(F.col(digest).isNotNull())
        .groupBy(digest)
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.col(digest).alias("shared_digest"), "first_page")
    )
    return (
        marked.select("page_id", "url", "html", digest)
        .join(first, F.col(digest) == F.col("shared_digest"), "left")
        .select("page_id", "url", "html", F.when(F.col("first_page") != F.col("page_id"), F.col("first_page")).alias("refers_to"))
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes a record for each page (page_id, url, html) into a new folder of
    archives of about `archive_bytes` each, or one longer record.

    A null html is an empty payload and a null url becomes a page URN. Rows
    that repeat a page each get a record. A page without page_id is always a
    response, and reads back without one.

    Spark's text writer ends every file with a separator. Here that is a zero
    byte, the last byte of any gzip member below 16 MiB; after a larger record
    comes an empty member, which readers pass over.
    """
    empty = zlib.compressobj(6, zlib.DEFLATED, 31).flush()

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(archive: bytearray) -> pa.RecordBatch:
            if archive[-1]:
                archive += empty
            return pa.RecordBatch.from_arrays([pa.array([bytes(archive[:-1])], pa.binary())], names=["archive"])

        archive = bytearray()
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, refers_to = (c[row].as_py() for c in batch.columns)
                archive += page_record(page_id, url, html or b"", refers_to)
                if len(archive) >= archive_bytes:
                    yield out(archive)
                    archive = bytearray()
        if archive:
            yield out(archive)

    marked = mark_revisits(pages, least_bytes).withColumn("html", F.col("html").cast("binary"))
    (
        marked.mapInArrow(archives, "archive binary")
        .select(F.col("archive").cast("string"))
        .write.mode("errorifexists")
        .option("lineSep", "\0")
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What the page records of a folder of archives say: page_id,
    payload_bytes, payload_digest, record_type, refers_to and the html of
    responses (null for revisits)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.binary())])
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in read_records(archive.as_py()):
                    head, _, payload = record.block.partition(b"\r\n\r\n")
                    http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    refers_to = record.fields.get("WARC-Refers-To")
                    rows.append({
                        "page_id": _page_of(record.fields["WARC-Record-ID"]),
                        "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": record.fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": record.fields["WARC-Type"],
                        "refers_to": _page_of(refers_to) if refers_to else None,
                        "html": None if refers_to else payload,
                    })
                    size += len(payload)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    out = T.StructType.fromDDL("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html binary")
    return files.mapInArrow(records, out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records that the archives hold."""
    path = new_run_dir(spark, "page-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("html")
