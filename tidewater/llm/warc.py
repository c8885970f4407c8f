"""Web archives: writing pages as WARC records and reading them back in sequence.

Each record is one gzip member. Pages with equal payloads share one response
record; the others are revisit records that name it.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

# Shorter payloads are stored again instead of being referred to.
LEAST_SHARED_BYTES = 100
CHUNK_BYTES, CHUNKS_PER_FILE = 1 << 20, 16
READ_BYTES = 1 << 16
_NAME = "urn:page:"
# Spark ends each line it writes with this gzip member, which holds nothing.
_NOTHING = gzip.compress(b"", mtime=0)


def record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{_NAME}{page}>", "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<{_NAME}{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class Record(NamedTuple):
    fields: dict[str, str]
    block: bytes


def records(archive: memoryview | bytes) -> Iterator[Record]:
    """Reads records one after the other, decompressing little at a time and framing blocks by their content length."""
    archive, held, member, at = memoryview(archive), bytearray(), zlib.decompressobj(31), 0
    fields, size = None, 0
    while True:
        if fields is None and (end := held.find(b"\r\n\r\n")) >= 0:
            lines = bytes(held[:end]).decode().split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError("no WARC record starts here")
            fields = dict(line.split(": ", 1) for line in lines[1:])
            size = int(fields["Content-Length"])
            del held[: end + 4]
        if fields is not None and len(held) >= size + 4:
            if held[size : size + 4] != b"\r\n\r\n":
                raise ValueError("a block is longer than its content length")
            yield Record(fields, bytes(held[:size]))
            del held[: size + 4]
            fields = None
            continue
        if member.eof:
            at -= len(member.unused_data)
            member = zlib.decompressobj(31)
        if at >= len(archive):
            if held or fields is not None:
                raise ValueError("the archive ends within a record")
            return
        held += member.decompress(archive[at : at + READ_BYTES])
        at = min(at + READ_BYTES, len(archive))


def write_archive(pages: DataFrame, path: str, date: str | None = None, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Writes a record per row of `pages` to compressed archives below `path`.

    Null pages are empty. Of equal payloads of at least 100 bytes, the one with
    the smallest id is stored; rows repeated under that id are stored again.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", "digest", F.when(F.col("first") < F.col("id"), F.col("first").cast("string")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = bytearray()
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                chunk += record(page.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date)
                if len(chunk) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([bytes(chunk)], pa.binary())], ["records"])
                    chunk.clear()
        if chunk:
            yield pa.RecordBatch.from_arrays([pa.array([bytes(chunk)], pa.binary())], ["records"])

    # A text file takes the bytes as they are, with a line end between them that gzip readers pass over.
    lines = rows.mapInArrow(write, "records binary").select(F.col("records").cast("string").alias("value"))
    options = {"encoding": "ISO-8859-1", "lineSep": _NOTHING.decode("latin-1"), "maxRecordsPerFile": CHUNKS_PER_FILE}
    lines.write.options(**options).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below `path`: page_id, url, payload (null for revisits), its full size and
    digest, record_type, refers_to, and whether the stored payload has the digest that the record names."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for fields, block in records(archive.as_buffer()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    full = int(http.rpartition(b"Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    revisit = fields["WARC-Type"] == "revisit"
                    intact = revisit or len(payload) == full and hashlib.sha256(payload).hexdigest() == digest
                    page, first = (fields.get(x, "")[len(_NAME) + 1 : -1] or None for x in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((page, fields.get("WARC-Target-URI"), None if revisit else payload, full, digest, fields["WARC-Type"], first, intact))
                    size += len(payload)
                    if size >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    text = pa.string()
    kinds = [text, text, pa.binary(), pa.int64(), text, text, text, pa.bool_()]
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string, intact boolean")


def archive_pages(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Archives all rows of `pages` in a new folder of the work area and returns what reading the archives gives."""
    spark = pages.sparkSession
    path = new_work_dir(spark, "warc")
    write_archive(pages, path, id_column=id_column)
    kind = dict(pages.dtypes)[id_column]
    found = read_archive(spark, path).where(F.when(F.col("intact"), True).otherwise(F.raise_error(F.lit("a payload differs from its digest")).cast("boolean")))
    return found.select(F.col("page_id").cast(kind).alias(id_column), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def run_warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The archived record of every page."""
    return archive_pages(spark.read.parquet(f"{root}/pages.parquet"))
