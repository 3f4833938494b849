"""Archive round trip: payloads, revisits and offsets."""

from __future__ import annotations

import base64
import gzip
import hashlib
from urllib.parse import unquote, urlparse

from ledgerlens.llm.queries import archived_pages
from ledgerlens.llm.warc import archive_pages, member


def check(rows, pages):
    newest = {}
    for i in sorted(pages):
        newest[pages[i]] = i
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        data = pages[r.page_id]
        response = newest[data]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (
            ("response", None) if response == r.page_id else ("revisit", response))


def test_all_pages(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    check(archived_pages(spark, odd_dir).collect(), pages)


def test_offsets_and_odd_pages(spark, tmp_path):
    rows = [(1, None, None), (2, "u\r\nx: y", ""), (3, "u", "\r\n\r\nWARC/1.1\0é"), (4, "v", "é" * 3_000_000),
            (5, "w", "\r\n\r\nWARC/1.1\0é"), (-6, "", "a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS id")
    index = archive_pages(pages, str(tmp_path / "out")).collect()
    check(index, {i: (h or "").encode() for i, _, h in rows})
    for r in index:
        with open(unquote(urlparse(r.file).path), "rb") as file:
            file.seek(r.offset)
            record = gzip.decompress(file.read(r.length))
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:page:{r.page_id}>".encode() in record
        if r.record_type == "response":
            assert record.endswith((dict((i, h) for i, _, h in rows)[r.page_id] or "").encode() + b"\r\n\r\n")


def test_large_record_ends_with_zero():
    record = bytes(17 << 20)
    assert gzip.decompress(member(record) + b"\0") == record


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(empty, str(tmp_path / "out")).count() == 0
