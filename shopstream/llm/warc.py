"""Web archives (WARC 1.1) written and read by Spark.

Payloads are cut into chunks, one row each: the record, the chunk's number and
the SHA-256 of the payload up to its end. A chunk becomes one WARC record, the
first a ``response`` and the others its ``continuation`` segments, so neither
the writer nor the reader ever holds a whole oversized record. A payload that an
earlier page already has is written as a ``revisit`` without it.

Spark's text writer and reader carry the bytes; their line separator is the
blank line that ends every WARC record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# Payloads under this size are always written in full.
MIN_SHARED_BYTES = 100
END = b"\r\n\r\n"
CHUNKS = "page long, url string, n_bytes long, digest string, refers_to long, chunk int, last boolean, " \
         "digest_so_far string, data binary"


def with_originals(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> DataFrame:
    """``page``, ``url``, ``payload`` (binary), ``n_bytes``, ``digest`` and ``refers_to``.

    ``refers_to`` is the smallest id with an equal payload of MIN_SHARED_BYTES or
    more, null for that page itself. A null payload is empty. Null ids come
    last: they refer to others, and others never to them.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("page"), F.col(url_column).alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("long").alias("n_bytes"),
                        F.sha2(payload, 256).alias("digest"))
    # digests alone are grouped; only shared ones meet the payloads again
    first = rows.where(F.col("n_bytes") >= MIN_SHARED_BYTES).groupBy("digest") \
        .agg(F.count("*").alias("n"), F.min("page").alias("first")).where("n > 1").drop("n")
    return rows.join(first, "digest", "left").select(
        "page", "url", "payload", "n_bytes", "digest",
        F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def _chunk(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [*batch.schema.names[:2], *batch.schema.names[3:]]
            kept = batch.select(names)
            at, number, last, so_far, data, held = [], [], [], [], [], 0

            def out() -> pa.RecordBatch:
                rows = kept.take(pa.array(at, pa.int64()))
                return pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(number, pa.int32()), pa.array(last), pa.array(so_far),
                     pa.array(data, pa.binary())], names=[*names, "chunk", "last", "digest_so_far", "data"])

            for i, value in enumerate(batch.column(2)):
                payload = memoryview(value.as_buffer() or b"") if batch.column(5)[i].as_py() is None else b""
                digest = hashlib.sha256()
                for k, start in enumerate(range(0, max(1, len(payload)), size)):
                    piece = bytes(payload[start: start + size])
                    digest.update(piece)
                    at.append(i), number.append(k), last.append(start + size >= len(payload))
                    so_far.append(digest.hexdigest()), data.append(piece)
                    held += len(piece)
                    if held > 8 * size:
                        yield out()
                        at, number, last, so_far, data, held = [], [], [], [], [], 0
            if at:
                yield out()
    return run


def chunked(records: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of what ``with_originals`` returns; revisits have one empty chunk.

    The chunks of a record follow one another in one partition.
    """
    return records.mapInArrow(_chunk(size), CHUNKS)


def write_archives(chunks: DataFrame, path: str, date: str) -> None:
    """Write the chunk table as gzipped WARC files into the new folder ``path``.

    ``date`` (ISO 8601, UTC) is when the pages were fetched.
    """
    # null ids and addresses stay out of their header lines
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page").cast("string"), F.lit("")))
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    first = F.col("chunk") == 0
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                                  F.col("n_bytes"), F.lit("\r\n\r\n"))).otherwise("")
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    total = F.octet_length(http) + F.octet_length("data")
    segment = F.when(first & F.col("last"), "").otherwise(F.concat(
        F.lit("\r\nWARC-Segment-Number: "), F.col("chunk") + 1,
        F.when(first, "").otherwise(F.concat(F.lit("\r\nWARC-Segment-Origin-ID: <"), name, F.lit(">")))))
    refers = F.when(F.col("refers_to").isNull(), "").otherwise(F.concat(
        F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
              "\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), name,
        F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("chunk") + 1)), F.lit(f">\r\nWARC-Date: {date}"),
        F.lit("\r\nWARC-Target-URI: "), address, segment, refers,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.when(first, F.col("digest")).otherwise(F.col("digest_so_far")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), total, F.lit("\r\n\r\n"), http)
    chunks.select(F.concat(header.cast("binary"), F.col("data")).cast("string").alias("value")) \
        .write.text(path, compression="gzip", lineSep=END.decode())


def _page(name: str) -> int | None:
    """The page id in <urn:page:ID>, null if there is none."""
    digits = name[len("<urn:page:"):-1]
    return int(digits) if digits else None


class _Reader:
    """Parses a stream of archive bytes that arrives in pieces."""

    def __init__(self) -> None:
        self.head = b""          # header bytes so far
        self.fields: dict[str, str] = {}
        self.left = 0            # block bytes still to come
        self.inside_http = False
        self.page: dict = {}     # the page whose payload is being read

    def feed(self, data: bytes) -> Iterator[dict]:
        while data:
            if self.left:
                part, data = data[: self.left], data[self.left:]
                self.left -= len(part)
                self.take(part)
                if not self.left:
                    self.fields = {}
                continue
            self.head = (self.head + data).lstrip(b"\r\n") if not self.head else self.head + data
            if END not in self.head:
                return
            head, data = self.head.split(END, 1)
            self.head = b""
            lines = head.decode().split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
            self.fields = dict(line.split(": ", 1) for line in lines[1:])
            self.left = int(self.fields["Content-Length"])
            if self.fields["WARC-Type"] != "continuation":
                yield from self.finish()
                self.page = {"fields": self.fields, "http": b"", "digest": hashlib.sha256(), "n": 0}
                self.inside_http = True

    def take(self, part: bytes) -> None:
        if self.inside_http:
            self.page["http"] += part
            if END not in self.page["http"]:
                return
            self.page["http"], part = self.page["http"].split(END, 1)
            self.inside_http = False
        self.page["digest"].update(part)
        self.page["n"] += len(part)

    def finish(self) -> Iterator[dict]:
        """The page that has been read, if any."""
        if self.page:
            fields, revisit = self.page["fields"], self.page["fields"]["WARC-Type"] == "revisit"
            told = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            size = int(self.page["http"].rsplit(b"Content-Length: ", 1)[1])
            found = told if revisit else self.page["digest"].hexdigest()
            if found != told or not revisit and size != self.page["n"]:
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            yield {"page": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI") or None,
                   "n_bytes": size, "digest": found, "type": fields["WARC-Type"],
                   "refers_to": _page(fields.get("WARC-Refers-To", ""))}
        self.page = {}


PAGES = pa.schema([("page", pa.int64()), ("url", pa.string()), ("n_bytes", pa.int64()), ("digest", pa.string()),
                   ("type", pa.string()), ("refers_to", pa.int64())])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = _Reader()
    for batch in batches:
        rows = [page for value in batch.column(0) for page in reader.feed(value.as_py() + END)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, PAGES)
    yield pa.RecordBatch.from_pylist(list(reader.finish()), PAGES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives that ``write_archives`` wrote: one row for each page.

    Returns ``page``, ``url``, ``n_bytes``, ``digest`` (SHA-256 of the bytes read;
    for a revisit what its header says), ``type`` (response or revisit) and
    ``refers_to``. A record whose bytes don't match its header is an error. Gzipped
    files are never split, so each is read in order by one task.
    """
    return spark.read.text(path, lineSep=END.decode()).select(F.col("value").cast("binary")) \
        .mapInArrow(_read, "page long, url string, n_bytes long, digest string, type string, refers_to long")
