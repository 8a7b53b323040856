"""Write web pages to WARC archives and read captures back from them.

A capture is three records: the request, the response (or a revisit of an equal, larger-numbered
page) and metadata. Request and metadata name the response in WARC-Concurrent-To; reading joins
the records of a capture through that identifier, wherever in the archives they lie.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from llm.tables import read
from rowaudit.sources.storage import checkpoint_dir

REVISIT_FROM_BYTES = 1000
RECORDS_PER_FILE = 3000
CAPTURED = "2026-01-01T00:00:00Z"
RECORD = "record_id string, kind string, concurrent_to string, refers_to string, uri string, page_id long, payload_bytes long, payload_digest string, block binary"


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    """One record as text, without the two line ends that close it; null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit("\r\n\r\n"), block)


def _record_id(kind: str, page: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), page, digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured: str = CAPTURED) -> None:
    """Write the captures of `pages` (page_id, url, html) as gzip WARC files into the new folder `path`.

    A null page body is empty. Of equal bodies of 1,000 bytes or more, the largest page_id is kept
    as the response and the others become revisits of it.
    """
    body = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"[\r\n]+", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    body = body.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "n": F.octet_length("html")})
    kept = body.where(F.col("n") >= REVISIT_FROM_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = body.join(kept, "digest", "left")
    own = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("url "), F.coalesce("url", F.lit(""))))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    response_id = _record_id("response", own, F.col("digest"))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(captured)}
    beside = lambda kind, media: {"WARC-Record-ID": _record_id(kind, own, F.col("digest")), "WARC-Concurrent-To": response_id, **common, "Content-Type": F.lit(media)}
    answer = {"WARC-Record-ID": response_id, **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": F.lit("application/http; msgtype=response")}
    status = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit("\r\n\r\n"))
    host, target = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1), F.regexp_extract("url", "^[a-z]+://[^/?#]*([^#]*)", 1)
    records = F.array(
        _record("request", beside("request", "application/http; msgtype=request"), F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit("\r\n\r\n"))),
        F.when(revisit, _record("revisit", answer | {"WARC-Refers-To": _record_id("response", F.col("first").cast("string"), F.col("digest")), "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}, status))
        .otherwise(_record("response", answer, F.concat(status, F.col("html")))),
        _record("metadata", beside("metadata", "application/warc-fields"), F.concat_ws("", F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.concat(F.lit("payload-bytes: "), F.col("n").cast("string"), F.lit("\r\n")))))
    (rows.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record; lengths, not separators, end a block."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _records(blocks: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64()] * 2 + [pa.string(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                with gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as stream:
                    for head, block in parse_records(io.BufferedReader(stream, 1 << 16)):
                        kind = head.get("warc-type")
                        fields = dict(re.findall(rb"(?m)^([\w-]+): (\d+)\r?$", block)) if kind == "metadata" else {}
                        number = lambda name: int(fields[name]) if name in fields else None
                        size, digest = number(b"payload-bytes"), head.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        if kind == "response":
                            payload = block.partition(b"\r\n\r\n")[2]
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        rows.append((head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"), head.get("warc-target-uri"), number(b"page-id"), size, digest, block if blocks else None))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * 9, kinds, strict=True)], names=names)
    return run


def read_captures(spark: SparkSession, path: str, blocks: bool = False) -> DataFrame:
    """One row per capture in the archives at `path`: nested request, answer (response or revisit) and metadata.

    Parts that no archive holds are null. Records' own blocks are returned if `blocks` is set.
    A capture written twice under the same identifiers is one capture.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records(blocks), RECORD)
    whole = F.struct(*records.columns)
    part = lambda *kinds: F.max_by(F.when(F.col("kind").isin(*kinds), whole), F.when(F.col("kind").isin(*kinds), F.col("record_id")))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(part("request").alias("request"), part("response", "revisit").alias("answer"), part("metadata").alias("metadata"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what they hold of each page."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(read(spark, tables_dir, "pages"), path)
    found = read_captures(spark, path).select("capture", "answer.kind", "answer.refers_to", "answer.payload_digest", "metadata.page_id", F.coalesce("answer.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"), "answer.uri")
    originals = found.where("kind = 'response'").select(F.col("capture").alias("kept"), F.col("page_id").alias("original"))
    kept = F.coalesce("refers_to", "capture")  # a response stands for itself, so that no task gets all rows without a reference
    return found.withColumn("kept", kept).join(originals, "kept", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), F.when(F.col("kind") == "revisit", F.col("original")).alias("refers_to"), "uri")
