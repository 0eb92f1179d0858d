"""Web archives (WARC) of crawled pages: writing, normalising and indexing.

:func:`write_archives` stores pages as gzip-compressed WARC files, one gzip
stream per file. Such monolithic files can only be read from the start, so
:func:`normalise_archives` inflates each once, from end to end, and rewrites
every record as a gzip member of its own; :func:`index_archives` then lists
where each member lies, so that one record can be read with one range request.

All files are written by Spark's own text writer, which commits whole tasks and
reaches every storage that Spark does. It ends each value with a separator:
for archives the two line ends that close a WARC record, and for members a zero
byte, which is the last byte of every member whose record is under 16 MB; a
larger record's member is followed by an empty member, which ends the same way.

Defined results: NULL html is an empty payload. Pages with equal payloads (by
SHA-1) are stored once, with the largest page id; all others, also ones without
an id, are revisits that refer to it. Rows that repeat that id are responses.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 5000
_CHUNK = 1 << 18
_END = b"\r\n\r\n"
INDEX_TYPE = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,"
              " payload_digest string, file string, offset bigint, length bigint")


def base32_sha1(data: Column) -> Column:
    """SHA-1 of text or bytes in upper-case base 32, as WARC headers hold it."""
    digest = F.sha1(data.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured: dt.datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page under ``path``. Payloads under ``least_bytes``
    are stored each time. ``captured`` (default: now) dates the records."""
    stamp = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html")).withColumn("digest", base32_sha1(F.col("html")))
    stored = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored"))
    rows = rows.join(stored, "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("id"), F.lit(f"WARC-Date: {stamp}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            urn("stored"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block)
    (rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", _END.decode())
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])}


def _inflated(data: memoryview) -> Iterator[bytes]:
    """The text of one or several gzip members, in pieces."""
    inflater = zlib.decompressobj(31)
    at = 0
    while at < len(data):
        yield inflater.decompress(data[at:at + _CHUNK])
        at += _CHUNK
        if inflater.eof:
            at = min(at, len(data)) - len(inflater.unused_data)
            inflater = zlib.decompressobj(31)


def records(data: memoryview) -> Iterator[bytes]:
    """The WARC records of a compressed archive, each with its closing line ends."""
    held = bytearray()
    needed = 0
    for piece in _inflated(data):
        held += piece
        while len(held) >= needed:
            if not needed:
                head = held.find(_END)
                if head < 0:
                    break
                needed = head + 4 + int(headers(bytes(held[:head]))["content-length"]) + len(_END)
            else:
                yield bytes(held[:needed])
                del held[:needed]
                needed = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def member(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte, holding one record."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    return packed if packed[-1] == 0 else packed + member(b"")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            held = []
            for record in records(memoryview(content.as_buffer())):
                held.append(member(record)[:-1])  # the writer's separator is the last byte
                if len(held) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])
                    held = []
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives under ``source`` with one gzip member per record."""
    (spark.read.format("binaryFile").load(source).select("content").mapInArrow(_members, "member binary")
     .select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(target))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def page(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    for batch in batches:
        for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, rows = memoryview(content.as_buffer()), 0, []
            while at < len(data):
                inflater, start, parts = zlib.decompressobj(31), at, []
                while not inflater.eof:
                    if at >= len(data):
                        raise ValueError(f"{file} ends within a member")
                    parts.append(inflater.decompress(data[at:at + 4096]))
                    at = min(at + 4096, len(data))
                at -= len(inflater.unused_data)
                head, _, block = b"".join(parts).partition(_END)
                if head:
                    warc, http = headers(head), headers(block.partition(_END)[0])
                    rows.append({
                        "page_id": page(warc["warc-record-id"]), "url": warc["warc-target-uri"],
                        "record_type": warc["warc-type"], "refers_to": page(warc.get("warc-refers-to")),
                        "payload_bytes": int(http["content-length"]),
                        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
                        "file": file, "offset": start, "length": at - start})
            yield pa.RecordBatch.from_pylist(rows, schema)


def index_archives(spark: SparkSession, archives: str, index: str) -> DataFrame:
    """Write the sidecar index of normalised archives as a Parquet table under
    ``index`` and return it: what each record is, and its file, offset and length."""
    (spark.read.format("binaryFile").load(archives).select("path", "content")
     .mapInArrow(_entries, INDEX_TYPE).write.parquet(index))
    return spark.read.parquet(index)
