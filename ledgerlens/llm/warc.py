"""Web archives: write pages as WARC files, make every record seekable, and index them.

``write_archives`` writes plain ``.gz`` files that hold one compressed stream
each.  ``normalise`` inflates each stream once and rewrites every record as a
gzip member of its own; ``index_archives`` reads the members and notes where
each starts, so that one record can be read without the rest.

Files are written by Spark's text writer, which puts a separator after each
row.  A WARC record ends with two line ends anyway, and a gzip member ends with
a zero byte: both serve as the separator, so the files hold nothing else.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
CHUNK = 1 << 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = ("file string, offset long, length long, record_type string, page_id long, url string, "
         "payload_bytes long, payload_digest string, refers_to long")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: 20 bits at a time make four letters."""
    hexed = F.sha1(data)
    groups = [F.conv(F.substring(hexed, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)]
    return F.concat(*[F.substring(F.lit(ALPHABET), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1))
                      for g in groups for s in (15, 10, 5, 0)])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", key: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write one record for each page to ``folder``, a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest key is the response and the others revisit it.  A null
    page is empty.  Line ends in an address are escaped.
    """
    page = pages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    # digests alone find the copies; payloads move once, by their unique key
    digests = page.select("id", F.sha1("payload").alias("sha"), F.length("payload").alias("n"))
    newest = digests.filter(F.col("n") >= min_revisit_bytes).groupBy("sha").agg(F.max("id").alias("response"))
    refers = digests.join(newest, "sha").filter("id != response").select("id", "response")
    page = page.join(refers, "id", "left").withColumn("revisit", F.col("response").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.length("payload").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload").cast("string"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("id").cast("string"),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("response").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit("\r\n\r\n"))
    (page.select(F.concat(header, http, body).alias("value")).write.option("lineSep", END.decode())
     .option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(folder))


def _records(content: bytes) -> Iterator[bytes]:
    """Records of a compressed archive; the stream is inflated once, a stretch at a time."""
    rest, data = content, b""
    while rest or data:
        stream = zlib.decompressobj(31)
        while not stream.eof and (rest or stream.unconsumed_tail):
            data += stream.decompress(rest, CHUNK)
            rest = stream.unconsumed_tail
            at = 0
            while (head := data.find(END, at)) >= 0:
                size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", data[at:head])[1])
                end = head + len(END) + size + len(END)
                if end > len(data):
                    break
                yield data[at:end]
                at = end
            data = data[at:]
        rest = stream.unused_data
        if not rest:
            break
    if data.strip():
        raise ValueError("an archive ends within a record")


def member(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte, which the writer adds."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    if packed[-1]:  # the size of records from 16 MB on ends otherwise: close with an empty member
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed += packer.compress(b"") + packer.flush()
    return packed[:-1]


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")


def normalise(spark: SparkSession, source: str, folder: str) -> None:
    """Rewrite the archives of ``source`` to ``folder`` with one gzip member for each record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in _records(content.as_py()):
                    held.append(member(record))
                    size += len(held[-1])
                    if size > CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])
    members = _files(spark, source, "*.gz").mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


def read_member(content: bytes, offset: int) -> tuple[bytes, int]:
    """The record that starts at ``offset``, and where the next member starts."""
    stream = zlib.decompressobj(31)
    at, out = offset, []
    while not stream.eof:
        out.append(stream.decompress(content[at:at + CHUNK]))
        at += CHUNK
    return b"".join(out), min(at, len(content)) - len(stream.unused_data)


def describe(record: bytes) -> dict:
    """Index entry of a record; the payload of a response is measured, not taken from its header."""
    head, _, block = record[:-len(END)].partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(END)
    revisit = fields["WARC-Type"] == "revisit"
    page = re.compile(r"<urn:page:(-?\d+)>")
    return {
        "record_type": fields["WARC-Type"], "page_id": int(page.match(fields["WARC-Record-ID"])[1]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
        else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "refers_to": int(page.match(fields["WARC-Refers-To"])[1]) if revisit else None}


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of normalised archives: file, offset, length and what it holds."""
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                        ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                content, at, rows = content.as_py(), 0, []
                while at < len(content):
                    record, end = read_member(content, at)
                    if record:
                        rows.append({"file": path, "offset": at, "length": end - at, **describe(record)})
                    at = end
                yield pa.RecordBatch.from_pylist(rows, schema)
    return _files(spark, folder, "part-*").mapInArrow(run, INDEX)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives below ``folder``, normalise them, and return their stored index."""
    spark = pages.sparkSession
    write_archives(pages, f"{folder}/streams", min_revisit_bytes)
    normalise(spark, f"{folder}/streams", f"{folder}/archives")
    index_archives(spark, f"{folder}/archives").write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")
