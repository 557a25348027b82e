"""Web pages as WARC archives: a writer, and a reader that splits archives.

An archive is a sequence of gzip members, one record each, so a reader can start
at any member.  Tasks get byte ranges.  Each looks for the gzip magic number from
the start of its range, accepts a place only if a WARC header decodes there, and
owns the records that start inside its range, reading past its end to finish the
last one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.tables import look_up, read_table, saved
from tidyshard.session import new_work_path

MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's window setting for gzip members
LEVEL = 4
READ_BYTES = 1 << 22
FEED_BYTES = 1 << 14
SPLIT_BYTES = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("archive string, position long, record_id string, record_type string, target_uri string, "
           "payload_digest string, refers_to string, payload_bytes long, payload binary, intact boolean")


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a folder that Spark may name ``file:/x``."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header, with the
    length of the payload that it leaves out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": uri and uri.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and REVISIT,
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition into ``folder``; returns (archive, n_bytes).

    ``records`` has record_id, target_uri, payload and refers_to, whose value
    makes a record a revisit.  A repeated task attempt writes a file of its own;
    the returned list, itself saved, names only files of attempts that counted."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, size = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    files, inner = open_folder(folder)
                    files.create_dir(inner, recursive=True)
                    out = files.open_output_stream(f"{inner}/{name}", compression=None)
                record = record_bytes(row[0], row[1], row[2], row[3], date)
                size += len(record)
                out.write(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["archive", "n_bytes"])

    return saved(records.select("record_id", "target_uri", "payload", "refers_to")
                 .mapInArrow(written, "archive string, n_bytes long"), "archives")


class _Ranges:
    """Reads of a file at any position, from one buffered stretch at a time."""

    def __init__(self, path: str):
        folder, name = path.rsplit("/", 1)
        files, inner = open_folder(folder)
        self.file, self.at, self.held = files.open_input_file(f"{inner}/{name}"), 0, b""

    def read(self, at: int, size: int) -> bytes:
        if not self.at <= at <= at + size <= self.at + len(self.held):
            self.at, self.held = at, self.file.read_at(max(size, READ_BYTES), at)
        return self.held[at - self.at:at - self.at + size]


def _starts_record(file: _Ranges, at: int) -> bool:
    try:
        return zlib.decompressobj(GZIP).decompress(file.read(at, 512), 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _next_record(file: _Ranges, at: int, end: int) -> int | None:
    """The first place from ``at`` and before ``end`` where a record starts."""
    while at < end:
        stretch = file.read(at, min(end - at, FEED_BYTES) + len(MAGIC) - 1)
        found = stretch.find(MAGIC)
        if found < 0:
            at += FEED_BYTES
        elif at + found < end and _starts_record(file, at + found):
            return at + found
        else:
            at += found + 1
    return None


def _inflate(file: _Ranges, at: int) -> tuple[bytes | None, int]:
    """A member's content and the place after it; None if it is cut or damaged."""
    member, parts, place = zlib.decompressobj(GZIP), [], at
    try:
        while not member.eof:
            piece = file.read(place, FEED_BYTES)
            if not piece:
                return None, at + 1
            parts.append(member.decompress(piece))
            place += len(piece)
    except zlib.error:
        return None, at + 1
    return b"".join(parts), place - len(member.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    kind, digest = warc.get("warc-type"), warc.get("warc-payload-digest", "").removeprefix("sha1:")
    whole = kind == "response"
    length = len(payload) if whole else int(_fields(http).get("content-length", 0))
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return (bare("warc-record-id"), kind, warc.get("warc-target-uri"), digest, bare("warc-refers-to"), length,
            payload if whole else None, payload_digest(payload) == digest if whole else None)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives`` (archive, n_bytes), read in splits of
    ``split_bytes``.  ``intact`` tells whether a response matches its digest.

    A damaged or cut member is skipped and reading goes on at the next valid
    one.  Members must be compressed: an archive stored inside another without
    compression would look like records of its own."""
    splits = archives.where("n_bytes > 0").select(
        "archive", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"),
        "n_bytes").select("archive", "start", F.least(F.col("start") + split_bytes, "n_bytes").alias("stop"))
    schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                        ("target_uri", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                file, rows, held = _Ranges(path), [], 0
                at = _next_record(file, start, stop)
                while at is not None:
                    record, after = _inflate(file, at)
                    if record is not None:
                        rows.append((path, at, *_parse(record)))
                        held += len(record)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                    at = _next_record(file, after, stop)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return splits.repartition(max(1, splits.count())).mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Page records ready to write: of those with equal payloads of at least
    ``least_bytes`` bytes, the smallest ``page_id`` holds the payload and the
    others refer to it.

    ``pages`` has page_id, url and html; null html is an empty payload.  Repeated
    rows are written again in the same role.  Null ids never hold a payload for
    others; other columns are ignored."""
    page = F.col("page_id").cast("long")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    signed = saved(pages.select(page.alias("page_id"), F.sha2(payload, 256).alias("digest"), F.length(payload).alias("n_bytes")), "payloads")
    firsts = signed.where(F.col("n_bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    again = look_up(signed, firsts, "digest", spread="page_id").where("first <> page_id or page_id is null and first is not null").select(
        F.coalesce("page_id", F.lit(-1)).alias("_page"), F.col("digest").alias("_digest"), "first").distinct()
    rows = pages.select(F.coalesce(page, F.lit(-1)).alias("_page"), F.sha2(payload, 256).alias("_digest"), page.alias("page_id"),
                        F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    return rows.join(again, ["_page", "_digest"], "left").select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), "target_uri", "payload", name("first").alias("refers_to"))


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages`` and report each record as read back from the archives."""
    archives = write_archives(mark_revisits(read_table(spark, folder, "pages")), new_work_path(spark, "warc"))
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
