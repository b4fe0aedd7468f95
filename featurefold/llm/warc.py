"""Web archives (WARC 1.1) written from a table of pages, and read back as a table of chunks.

A payload travels as chunks: one row for each record and chunk number, with at most ``CHUNK_BYTES``
bytes. Digests are carried from chunk to chunk, so no step after the input table handles a whole large
payload. In the archive, a payload of several chunks becomes a segmented record: a response with the
first chunk and a continuation record for each further one.

Of pages with the same payload, the one with the smallest id is stored as a response. The others become
revisit records, which name that page and state the payload's length and digest.

Spark's text writer makes the archives and commits each file as a whole; every file is gzipped, and
unpacked it is a plain WARC file. The reader takes gzipped archives, also those from elsewhere that
have one gzip member for each record. A file is read in order by one task, which holds a chunk at a time.

A null html counts as the empty payload, and a page without URL has no target URI. White space and
control characters in URLs are dropped. Repeated rows are written as often as they occur. A page with
null id refers to others but is named by none.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.llm.shared import looked_up, small_side, whole_text, written
from featurefold.session import fresh_folder
from featurefold.sources.tables import read_table

#: Most bytes of a payload in one row and in one record of an archive.
CHUNK_BYTES = 1 << 20
#: Rows taken out of an Arrow batch at once.
ROWS_AT_ONCE = 64

_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The pages with chunk (from 0), last and data in place of html, one row for each chunk."""
    others = [c for c in pages.columns if c != "html"]
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(whole_text("html")) / chunk_bytes).cast("int"))
    rows = pages.select(*others, whole_text("html").cast("binary").alias("html"), count.alias("chunks")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    part = F.when(F.col("chunks") == 1, F.col("html")).otherwise(
        F.substring("html", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return rows.select(*others, "chunk", (F.col("chunk") == F.col("chunks") - 1).alias("last"), part.alias("data"))


def payload_digests(chunks: DataFrame) -> DataFrame:
    """page_id, html_key, payload_bytes and payload_digest of each payload, carried along its chunks.

    ``chunks`` are as ``payload_chunks`` makes them, in that order.
    """
    def carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, size = hashlib.sha1(), 0
        for batch in batches:
            ended: list[tuple] = []
            for start in range(0, len(batch), ROWS_AT_ONCE):
                for page, key, last, data in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)):
                    digest.update(data)
                    size += len(data)
                    if last:
                        ended.append((page, key, size, base64.b32encode(digest.digest()).decode()))
                        digest, size = hashlib.sha1(), 0
            yield _batch(ended, [("page_id", pa.int64()), ("html_key", pa.int64()), ("payload_bytes", pa.int64()),
                                 ("payload_digest", pa.string())])

    return chunks.select("page_id", "html_key", "last", "data").mapInArrow(
        carried, "page_id long, html_key long, payload_bytes long, payload_digest string")


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def first_captures(payloads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The payloads with refers_to, the smallest page id that has the same one; null for that page itself.

    Payloads of fewer than ``least_bytes`` bytes are always stored in full.
    """
    repeated = (payloads.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    found = looked_up(payloads, written(repeated, "repeated-payloads"), "payload_digest", "page_id")
    other = ~F.col("first").eqNullSafe(F.col("page_id"))
    return found.select(*payloads.columns, F.when(other, F.col("first")).alias("refers_to"))


def _field(name: str, *value: Column | str) -> Column:
    """A header line, or nothing if a part of its value is null."""
    parts = [F.lit(v) if isinstance(v, str) else v.cast("string") for v in value]
    return F.coalesce(F.concat(F.lit(f"{name}: "), *parts, F.lit("\r\n")), F.lit(""))


def archive_records(pages: DataFrame, payloads: DataFrame, date: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The bytes of every record as one string column, without the two line ends that close a record."""
    known = payloads.dropDuplicates(["page_id", "html_key"]).withColumnRenamed("page_id", "id")
    own = F.col("page_id").eqNullSafe(F.col("id")) & (F.xxhash64(whole_text("html")) == F.col("html_key"))
    revisit, first, page = F.col("refers_to").isNotNull(), F.col("chunk") == 0, F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _field("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    joined = pages.join(small_side(pages.sparkSession, known), own).select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), "payload_bytes", "payload_digest",
        "refers_to", http.alias("http"), F.when(~revisit, F.col("html")).alias("html"))
    rows = payload_chunks(joined, chunk_bytes).withColumn("number", F.col("chunk") + 1)
    opening = F.concat(
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", "<urn:page:", page, ">"),
        _field("WARC-Payload-Digest", "sha1:", F.col("payload_digest")),
        F.when(revisit, _field("WARC-Profile", _REVISIT_PROFILE)).otherwise(""),
        _field("WARC-Refers-To", "<urn:page:", F.col("refers_to"), ">"),
        F.when(~F.col("last"), _field("WARC-Segment-Number", "1")).otherwise(""),
        _field("Content-Type", "application/http; msgtype=response"),
        _field("Content-Length", F.octet_length("http") + F.octet_length("data")))
    going_on = F.concat(
        _field("WARC-Type", "continuation"), _field("WARC-Record-ID", "<urn:page:", page, ":", F.col("number"), ">"),
        _field("WARC-Segment-Origin-ID", "<urn:page:", page, ">"), _field("WARC-Segment-Number", F.col("number")),
        F.when(F.col("last"), _field("WARC-Segment-Total-Length", F.octet_length("http") + F.col("payload_bytes"))).otherwise(""),
        _field("Content-Length", F.octet_length("data")))
    return rows.select(F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Date", date), _field("WARC-Target-URI", F.col("url")),
        F.when(first, opening).otherwise(going_on), F.lit("\r\n"),
        F.when(first, F.col("http")).otherwise(""), F.col("data").cast("string")).alias("value"))


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None, chunk_bytes: int = CHUNK_BYTES,
                   least_bytes: int = 0) -> None:
    """Write page_id, url and html of all pages as archives in ``folder``, which must be new.

    ``date`` is when the pages were captured, now if not given. For ``least_bytes`` see ``first_captures``.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    keyed = rows.withColumn("html_key", F.xxhash64(whole_text("html")))
    payloads = written(payload_digests(payload_chunks(keyed, chunk_bytes)), "payload-digests")
    captured = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = archive_records(rows, written(first_captures(payloads, least_bytes), "captures"), captured, chunk_bytes)
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").text(folder)


class ArchiveParser:
    """Turns the bytes of an archive, fed piece by piece, into rows of payload chunks."""

    FIELDS = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
              ("refers_to", pa.string()), ("stated_bytes", pa.int64()), ("stated_digest", pa.string()),
              ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string())]

    def __init__(self, with_data: bool, chunk_bytes: int) -> None:
        self.with_data, self.chunk_bytes = with_data, chunk_bytes
        self.buffer, self.step, self.left = b"", self._header, 0
        self.record: tuple = ()

    def feed(self, piece: bytes) -> list[tuple]:
        """The rows that the piece completes."""
        self.buffer += piece
        self.rows: list[tuple] = []
        while self.step():
            pass
        return self.rows

    def _header(self) -> bool:
        self.buffer = self.buffer.lstrip(b"\r\n")
        head, end, rest = self.buffer.partition(_END)
        if not end:
            return False
        fields = self._fields(head)
        self.buffer, self.left = rest, int(fields.get("content-length", 0))
        self.final = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        if fields.get("warc-type") != "continuation":
            self.record = (fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"), fields.get("warc-target-uri"),
                           fields.get("warc-refers-to", "").strip("<>") or None)
            self.stated = [None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None]
            self.digest, self.size, self.chunk, self.held = hashlib.sha1(), 0, 0, b""
        http = fields.get("content-type", "").startswith("application/http")
        self.step = self._http if http else self._payload
        return True

    def _http(self) -> bool:
        head, end, _ = self.buffer[:self.left].partition(_END)
        if not end and len(self.buffer) < self.left:
            return False
        if end:
            length = self._fields(head).get("content-length", "")
            self.stated[0] = int(length) if length.isdigit() else None
            self.buffer, self.left = self.buffer[len(head) + len(_END):], self.left - len(head) - len(_END)
        self.step = self._payload
        return True

    def _payload(self) -> bool:
        part = self.buffer[:self.left]
        self.buffer, self.left = self.buffer[len(part):], self.left - len(part)
        self.digest.update(part)
        self.size += len(part)
        if self.with_data:
            self.held += part
            while len(self.held) > self.chunk_bytes:
                self._row(self.held[:self.chunk_bytes], False)
                self.held = self.held[self.chunk_bytes:]
        if self.left:
            return False
        if self.final:
            self._row(self.held if self.with_data else None, True)
        self.step = self._header
        return True

    def _row(self, data: bytes | None, last: bool) -> None:
        digest = base64.b32encode(self.digest.digest()).decode() if last else None
        self.rows.append((*self.record, *self.stated, self.chunk, last, data, self.size if last else None, digest))
        self.chunk += 1

    @staticmethod
    def _fields(head: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in lines}


def read_archives(spark: SparkSession, folder: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of gzipped archives, one row for each record and chunk number.

    The last chunk of a record has payload_bytes and payload_digest, as found; stated_bytes and
    stated_digest are what the record says. Without data, each record has its last row only.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, file = ArchiveParser(with_data, chunk_bytes), None
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = []
                for path, piece in zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns)):
                    if path != file:
                        parser, file = ArchiveParser(with_data, chunk_bytes), path
                    rows += parser.feed(piece + _END)
                if rows:
                    yield _batch(rows, ArchiveParser.FIELDS)

    pieces = spark.read.option("lineSep", _END.decode()).text(folder).select(
        F.col("_metadata.file_path"), F.col("value").cast("binary"))
    return pieces.mapInArrow(parsed, (
        "record_id string, record_type string, target_uri string, refers_to string, stated_bytes long, "
        "stated_digest string, chunk int, last boolean, data binary, payload_bytes long, payload_digest string"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each page in archives of ``write_archives``, with its full payload's length and digest.

    intact tells whether a response's payload is as its record states.
    """
    records = read_archives(spark, folder, with_data=False)
    revisit = F.col("record_type") == "revisit"

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
        (revisit | ((F.col("stated_bytes") == F.col("payload_bytes")) & (F.col("stated_digest") == F.col("payload_digest")))).alias("intact"))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives to the shared folder and return what the archives hold of each."""
    folder = fresh_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return archived_pages(spark, folder)
