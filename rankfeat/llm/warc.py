"""Web archives (WARC): writing captures, reading records, and assembling transactions.

A capture is written as three records, a request, a response (or a revisit that points to an
earlier equal payload) and a metadata record; the request and the metadata name the response
in ``WARC-Concurrent-To``.  Reading streams through gzip archives record by record, and
:func:`assemble_captures` joins the records of one transaction into one nested row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfeat.llm.storage import read_table, saved
from rankfeat.session import run_dir

# A payload this long (in bytes) that occurred before is written as a revisit.
REVISIT_BYTES = 100

_MARK = "WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, warc_date string, concurrent_to string, "
    "refers_to string, content_type string, declared_digest string, complete boolean, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", min_revisit_bytes: int = REVISIT_BYTES) -> None:
    """Writes every row of ``pages`` (``id_col``, url, html) to gzip archives under ``path``.

    Among payloads that are equal and long enough, the one with the smallest id is the
    response and the others are revisits of it.  Null html is an empty payload, a null url an
    empty target.  Rows that are equal in all three columns are one capture; rows that
    share only the id are captures of their own.  Further columns are not written.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    page = (
        pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record", _record_id("id", "url", "digest"))
    )
    firsts = (
        page.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("id", "url")).alias("first"), F.count_distinct("record").alias("copies"))
        .filter("copies > 1")
        .select("digest", _record_id("first.id", "first.url", "digest").alias("original"))
    )
    page = page.join(firsts, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("original") != F.col("record"), F.lit(False))
    )
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), F.col("record"), F.lit("\r\n"))
    pointer = F.concat(F.lit("WARC-Refers-To: "), F.col("original"), F.lit(f"\r\nWARC-Profile: {_REVISIT_PROFILE}\r\n"))
    part = lambda name: F.concat(F.regexp_replace("record", ">$", ""), F.lit(f":{name}>"))
    records = F.array(
        _record("request", part("request"), concurrent, "application/http;msgtype=request", F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(F.col("revisit"), _record("revisit", F.col("record"), F.concat(digest, pointer), "application/http;msgtype=response", http))
        .otherwise(_record("response", F.col("record"), digest, "application/http;msgtype=response", F.concat(http, F.col("payload")))),
        _record("metadata", part("metadata"), concurrent, "application/warc-fields", F.concat(F.lit("id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n"))),
    )
    page.select(F.explode(records)).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def _record_id(*columns: str) -> Column:
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in columns]
    return F.concat(F.lit("<urn:sha256:"), F.sha2(F.concat_ws(" ", *fields), 256), F.lit(">"))


def _record(kind: str, record_id: Column, headers: Column, content_type: str, block: Column) -> Column:
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: "), record_id,
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\n"), headers,
        F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip archives under ``path``, see ``RECORD_SCHEMA``.

    The archives are read as text cut at the version mark, so any store that Spark reads will
    do and one record at a time is in memory; a mark inside a record is recognised by
    ``Content-Length`` and put back.  The payload is the block without its HTTP header.  A
    record that its archive ends early is returned with ``complete`` false.
    """
    parts = spark.read.option("lineSep", _MARK).text(path).select(F.col("value").cast("binary"), "_metadata.file_path")
    return parts.mapInArrow(_parsed, RECORD_SCHEMA)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
    file, parts, missing = None, [], 0
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        kinds = [pa.string()] * 8 + [pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        rows.clear()
        return out

    held = 0
    for chunk in batches:
        for part, path in zip(chunk.column(0), chunk.column(1)):
            if path.as_py() != file:
                if parts:
                    rows.append(_fields(b"".join(parts)))
                file, parts, missing = path.as_py(), [], 0
                continue  # what stands before the first mark
            data = part.as_py()
            if parts and missing > 0:
                parts += [_MARK.encode(), data]
                missing -= len(_MARK) + len(data)
            else:
                if parts:
                    rows.append(_fields(b"".join(parts)))
                parts, missing = [data], 0
            if missing == 0 and len(parts) == 1 or b"\r\n\r\n" not in parts[0]:
                whole = b"".join(parts)
                parts, missing = [whole], _missing(whole)
            held += len(data)
            if rows and (held > 8 << 20 or len(rows) >= 4096):
                yield batch()
                held = 0
    if parts:
        rows.append(_fields(b"".join(parts)))
    if rows:
        yield batch()


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _missing(record: bytes) -> int:
    """How many bytes of the record are still to come; 1 while its header is incomplete."""
    head, end, block = record.partition(b"\r\n\r\n")
    return int(_headers(head).get("content-length") or 0) - len(block) if end else 1


def _fields(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    h = _headers(head)
    length = int(h.get("content-length") or 0)
    block = rest[:length]
    payload = block.partition(b"\r\n\r\n")[2] if h.get("content-type", "").startswith("application/http") else block
    return (
        *(h.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-concurrent-to", "warc-refers-to", "content-type", "warc-payload-digest")),
        len(rest) >= length, len(payload), hashlib.sha256(payload).hexdigest(), payload,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: ``record_id``, ``response``, ``requests`` and
    ``metadata`` (arrays of the records concurrent to it).

    A record that occurs several times counts once.  Requests and metadata that name no
    response of the table make no capture.
    """
    fields = [c for c in records.columns if c != "record_id"]
    is_response = F.col("record_type").isin("response", "revisit", "resource")
    answers = records.filter(is_response).dropDuplicates(["record_id"]).select("record_id", F.struct(*fields).alias("response"))
    others = (
        records.filter(F.col("record_type").isin("request", "metadata")).dropDuplicates(["record_id"])
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(*[
            F.collect_list(F.when(F.col("record_type") == kind, F.struct("record_id", "target_uri", "content_type", "payload"))).alias(name)
            for kind, name in (("request", "requests"), ("metadata", "metadata"))
        ])
    )
    return answers.join(others, "record_id", "left")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back, and reports each capture: payload size
    and digest, whether it is a response or a revisit, and which page a revisit refers to."""
    path = run_dir(spark, "llm/archives")
    write_captures(read_table(spark, data_dir, "pages"), path)
    captures = saved(assemble_captures(read_records(spark, path)).select(
        "record_id",
        F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"id: (-?\d+)", 1).try_cast("bigint").alias("page_id"),
        *[F.col("response")[c].alias(c) for c in ("payload_bytes", "payload_digest", "record_type", "refers_to")],
    ), "captures")
    originals = captures.filter("record_type = 'response'").select(
        F.col("record_id").alias("original"), F.col("page_id").alias("original_id"),
        F.col("payload_bytes").alias("original_bytes"), F.col("payload_digest").alias("original_digest"),
    )
    # A response is its own original, so rows without a pointer don't meet in one task.
    return captures.join(originals, F.coalesce("refers_to", "record_id") == F.col("original"), "left").select(
        "page_id",
        F.coalesce("original_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original_id")).alias("refers_to"),
    )
