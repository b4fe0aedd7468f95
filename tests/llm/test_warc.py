"""Archives are read back as they were written, by this library and as plain WARC, on made-up pages."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

from featurefold.llm import warc

# The first payload of page 7 looks like the end of a record and the start of another one.
PAGES = [(1, "http://a/ b", "x" * 50), (2, "http://b", "x" * 50), (4, "u", ""), (5, None, None),
         (7, "u", "a\r\n\r\nWARC/1.1\r\n\r\r\n\r\n" * 9), (9, "u", "é€" * 40), (None, "n", "é€" * 40),
         (None, "n", "only here"), (11, "u", "\r\n"), (12, "u", "\n\r\n\r\n\r\n"), (12, "u", "same id"), (12, "u", "same id")]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected(least_bytes: int = 0) -> list[tuple]:
    first: dict[bytes, int] = {}
    payloads = [(page, (html or "").encode()) for page, _, html in PAGES]
    for page, data in payloads:
        if page is not None and len(data) >= least_bytes:
            first[data] = min(page, first.get(data, page))
    rows = []
    for page, data in payloads:
        other = first.get(data, page)
        rows.append((page, len(data), sha1(data), "response" if other == page else "revisit", None if other == page else other))
    return sorted(rows, key=str)


def test_pages_come_back(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, chunk int")
    for name, size, least in (("small", 16, 0), ("large", 1 << 20, 0), ("all", 1 << 20, 10)):
        folder = f"{scratch_dir}/{name}"
        warc.write_archives(pages.repartition(3), folder, chunk_bytes=size, least_bytes=least)
        back = warc.archived_pages(spark, folder).collect()
        assert all(r.intact for r in back)
        assert sorted((tuple(r)[:5] for r in back), key=str) == expected(least)
    chunks = warc.read_archives(spark, f"{scratch_dir}/small", chunk_bytes=7).where("record_id = 'urn:page:9'").collect()
    assert b"".join(bytes(r.data) for r in sorted(chunks, key=lambda r: r.chunk)) == ("é€" * 40).encode()
    assert [r.chunk for r in chunks] == [*range(29)] and [r.last for r in chunks] == [False] * 28 + [True]


def test_records_follow_each_other_as_the_format_asks(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/w", chunk_bytes=16)
    kinds = []
    for path in glob.glob(f"{scratch_dir}/w/*.gz"):
        with gzip.open(path) as file:
            data = file.read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= fields.keys()
            length = int(fields["Content-Length"])
            assert rest[length:length + 4] == b"\r\n\r\n"
            kinds.append(fields["WARC-Type"])
            data = rest[length + 4:]
    assert kinds.count("response") + kinds.count("revisit") == len(PAGES) and "continuation" in kinds


def test_archives_from_elsewhere_and_no_pages(spark, scratch_dir):
    # Made up for the test: one gzip member for each record, the second archive cut short.
    record = (b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n%s\r\n%s\r\n\r\n")
    note = gzip.compress(record % (b"warcinfo", 1, 4, b"", b"note"))
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    page = gzip.compress(record % (b"response", 2, len(http), b"Content-Type: application/http\r\n", http))
    for name, data in (("a", note + page), ("b", gzip.compress(record % (b"resource", 3, 99, b"", b"cut"))), ("c", page)):
        with open(f"{scratch_dir}/{name}.warc.gz", "wb") as file:
            file.write(data)
    rows = warc.read_archives(spark, scratch_dir).collect()
    assert sorted((r.record_type, bytes(r.data), r.payload_digest) for r in rows) == [
        ("response", b"body", sha1(b"body"))] * 2 + [("warcinfo", b"note", sha1(b"note"))]
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert warc.archived_pages(spark, f"{scratch_dir}/none").count() == 0


def test_frequent_keys_are_dealt_over_tasks(spark):
    from featurefold.llm.shared import looked_up

    rows = spark.createDataFrame([(i, i % 3 or None) for i in range(100)], "id long, key long")
    table = spark.createDataFrame([(1, "a"), (7, "b")], "key long, value string")
    want = sorted((i, "a" if i % 3 == 1 else None) for i in range(100))
    for most in (0, 10):
        assert sorted((r.id, r.value) for r in looked_up(rows, table, "key", "id", max_rows=most).collect()) == want
