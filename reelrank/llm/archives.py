"""Web archives (WARC) in which each distinct payload is stored once.

Payloads that occur more than once are found by digest: only headers are
shuffled, grouped by payload digest, and the record with the smallest id
keeps the payload as a ``response``.  The others become ``revisit`` records,
joined to that original, with fresh headers that refer to it.

Archives are written by Spark's own text writer: a WARC file is a run of
records that each end in two line breaks, which is the writer's line
separator.  So output commits and any file system that Spark reaches work as
for every other table.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records in one archive file; a reading task holds one compressed file at a time.
RECORDS_PER_FILE = 2_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives give it."""
    digest = F.sha1(payload)
    # Twenty bits at a time: five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """For each record that repeats an earlier payload: ``id``, ``original_id``, ``original_url``.

    ``headers`` has ``id``, ``url``, ``digest`` and ``payload_bytes``.  The
    original is the record with the smallest id; payloads under ``min_bytes``
    are never revisits.
    """
    originals = (
        headers.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original_id"), F.min_by("url", "id").alias("original_url"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    return headers.join(originals, "digest").where("id > original_id").select("id", "original_id", "original_url")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(page_id.cast("string")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null; control characters become blanks."""
    clean = F.regexp_replace(value, "[\\x00-\\x1F\\x7F]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(LINE)), F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 0,
    date: datetime.datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages``, with repeated payloads stored once.

    Ids must be unique and not null.  A null payload counts as empty, and a
    null url leaves its header out.  Other columns are ignored.
    """
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    headers = rows.select(
        "id", "url", payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").alias("payload_bytes")
    )
    records = rows.join(resolve_revisits(headers, min_bytes), "id", "left")
    revisit = F.col("original_id").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(LINE + LINE),
    )
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("id"))),
        _header("WARC-Date", F.lit(stamp)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("payload")))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("original_id")))),
        _header("WARC-Refers-To-Target-URI", F.when(revisit, F.col("original_url"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", block_bytes.cast("string")),
        F.lit(LINE),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    (
        records.select(record.alias("value"))
        .write.option("lineSep", LINE + LINE)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive file, gzip-compressed or plain."""
    raw = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            if version.strip():
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            continue  # the line breaks that end a record
        head = _fields(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        block.readline()
        http = _fields(block)
        payload = block.read()
        kind = head["warc-type"]
        refers_to = head.get("warc-refers-to")
        declared = head["warc-payload-digest"].removeprefix("sha1:")
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else declared
        if found != declared:
            raise ValueError(f"payload of {head['warc-record-id']} doesn't have its digest")
        yield {
            "id": unquote(head["warc-record-id"][10:-1]),
            "url": head.get("warc-target-uri"),
            "payload_bytes": int(http["content-length"]) if kind == "revisit" else len(payload),
            "payload_digest": declared,
            "record_type": kind,
            "refers_to": unquote(refers_to[10:-1]) if refers_to else None,
            "payload": payload if kind == "response" else None,
        }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records under ``path``: ids as text, and ``payload binary`` (null for revisits)."""
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()][: len(names)]
    schema = pa.schema(list(zip(names, types)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records = [{n: r[n] for n in names} for r in parse_archive(content.as_py())]
                yield pa.RecordBatch.from_pylist(records, schema)

    ddl = "id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ddl + ", payload binary" * with_payload)
