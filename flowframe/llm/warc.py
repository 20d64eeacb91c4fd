"""WARC archives written from and read into tables of record chunks.

A record of any size is a run of rows ``(record, chunk_no, data)``.  Writer and
reader hold one chunk at a time; the reader passes on the digest of all data so
far with every chunk, so the last chunk has that of the whole payload.

Each record is a gzip member of its own, as the format's users expect.  Payloads
stand in an HTTP response block, whose headers give their full size, also where a
revisit record leaves the payload out because an earlier record has it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.session import scratch_dir, written
from flowframe.tables import read_table

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = ("record_id string, record_type string, target_uri string, refers_to string, stated_digest string, "
         "stated_bytes long, chunk_no int, data binary, bytes_so_far long, digest_so_far string, is_last boolean")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _headers(row: dict, date: str) -> bytes:
    """The record's own headers and those of its HTTP block."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{row['record_id']}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base32_sha1(row['sha1'])}"]
    if row["target_uri"]:
        lines.append(f"WARC-Target-URI: {' '.join(row['target_uri'].split())}")
    if revisit:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {_REVISIT}"]
    size = len(http) + (0 if revisit else row["payload_bytes"])
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {size}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    files, target = FileSystem.from_uri(folder)
    name, raw, member = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["chunk_no"] == 0:
                if raw is not None and raw.tell() >= archive_bytes:
                    raw.close()
                    yield pa.record_batch([[name]], ["file"])
                    raw = None
                if raw is None:  # a name of its own for each try of a task: what a lost one leaves is never read
                    name = f"records-{uuid.uuid4().hex}.warc.gz"
                    raw = files.open_output_stream(f"{target}/{name}", compression=None)
                member = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
                member.write(_headers(row, date))
            member.write(row["data"])
            if row["is_last"]:
                member.write(b"\r\n\r\n")
                member.close()
    if raw is not None:
        raw.close()
        yield pa.record_batch([[name]], ["file"])


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` into archives in ``folder`` and return their names as ``(file)``.

    records: ``record_id, target_uri, refers_to`` (null but for revisits), ``sha1,
    payload_bytes`` of the full payload and the ``payload``.
    """
    files, target = FileSystem.from_uri(folder)
    files.create_dir(target)
    last = F.floor((F.greatest(F.octet_length("payload"), F.lit(1)) - 1) / chunk_bytes).cast("int")
    cut = lambda k: F.struct(k.alias("chunk_no"), F.substring(F.col("payload"), k * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
                             (k == last).alias("is_last"))
    chunks = records.select("record_id", "target_uri", "refers_to", "sha1", "payload_bytes",
                            F.inline(F.transform(F.sequence(F.lit(0), last), cut)))
    return written(chunks.mapInArrow(partial(_write, folder=folder, date=date, archive_bytes=archive_bytes), "file string"),
                   "archive-names")


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _chunks(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of all records in an unpacked archive."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(stream)
        left, http = int(head.get("content-length", 0)), {}
        if head.get("content-type", "").startswith("application/http"):
            block = _Counted(stream, left)
            block.readline()
            http, left = _fields(block), block.left
        plain = lambda name: head[name].strip("<>") if name in head else None
        row = {"record_id": plain("warc-record-id"), "record_type": head.get("warc-type"),
               "target_uri": plain("warc-target-uri"), "refers_to": plain("warc-refers-to"),
               "stated_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "stated_bytes": int(http["content-length"]) if http.get("content-length", "").isdigit() else None}
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {row['record_id']} ends early")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            yield row | {"chunk_no": number, "data": data, "bytes_so_far": done,
                         "digest_so_far": base32_sha1(digest.digest()), "is_last": not left}
            number += 1
            if not left:
                break


class _Counted:
    """Lines from a stream, at most ``left`` bytes in all."""

    def __init__(self, stream: io.BufferedIOBase, left: int):
        self.stream, self.left = stream, left

    def readline(self) -> bytes:
        line = self.stream.readline(self.left)
        self.left -= len(line)
        return line


def _read(batches: Iterator[pa.RecordBatch], folder: str, chunk_bytes: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    files, source = FileSystem.from_uri(folder)
    for batch in batches:
        for name in batch.column(0).to_pylist():
            with files.open_input_stream(f"{source}/{name}", compression=None, buffer_size=1 << 20) as raw:
                rows, size = [], 0
                for row in _chunks(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20), chunk_bytes):
                    rows.append(row)
                    size += len(row["data"])
                    if size >= 4 * chunk_bytes or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(names: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives ``names(file)`` in ``folder``: one task per archive.

    ``digest_so_far`` (base-32 SHA-1) and ``bytes_so_far`` cover a record's data up
    to and with the chunk.  A record without data has one empty chunk.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    count = max(1, names.count())
    return (names.repartitionByRange(count, "file")
            .mapInArrow(partial(_read, folder=folder, chunk_bytes=chunk_bytes,
                                schema=to_arrow_schema(StructType.fromDDL(_READ))), _READ))


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                 least_revisit_bytes: int = 0) -> DataFrame:
    """Pages as records for :func:`write_archives`.

    Of pages with equal payloads of at least ``least_revisit_bytes`` the one with
    the smallest id is written, the others revisit it.  A null payload is empty.
    Rows that repeat that id are all written; so is a row without an id.  Each row
    is judged by its own payload, also where an id has several.  Other columns are
    ignored; no rows give no records.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    digests = written(rows.select("page_id", F.unhex(F.sha1("payload")).alias("sha1"),
                                  F.octet_length("payload").cast("long").alias("payload_bytes")), "payload-digests")
    same = ["sha1", "payload_bytes"]
    first = (digests.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy(*same)
             .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id"))
    revisits = written(digests.join(first, same).where("page_id <> first_id").select("page_id", *same, "first_id").distinct(),
                       "revisits")
    record = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return (rows.withColumn("sha1", F.unhex(F.sha1("payload")))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .join(revisits, ["page_id", *same], "left")
            .select(F.coalesce(record("page_id"), F.lit("urn:page:")).alias("record_id"), "target_uri",
                    record("first_id").alias("refers_to"), "sha1", "payload_bytes",
                    F.when(F.col("first_id").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload")))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into WARC archives and read back what each record says."""
    folder = scratch_dir(spark, "archives")
    names = write_archives(page_records(read_table(spark, tables_dir, "pages")), folder)
    whole = F.col("record_type") == "response"
    page = lambda c: F.substring_index(F.col(c), ":", -1).try_cast("long")
    return (read_archives(names, folder).where("is_last")
            .select(page("record_id").alias("page_id"),
                    F.when(whole, F.col("bytes_so_far")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
                    F.when(whole, F.col("digest_so_far")).otherwise(F.col("stated_digest")).alias("payload_digest"),
                    "record_type", page("refers_to").alias("refers_to")))
