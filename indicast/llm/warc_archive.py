"""Web archives that keep each payload once.

An archive is a folder with two parts:

    payloads   WARC files with one resource record per distinct payload, named
               by the SHA-256 of its bytes
    headers    the exact header of every record, with the digest of its payload

:func:`read_archive` joins the two into the original records, and
:func:`write_warc` turns those into ordinary WARC files.  A record whose payload
has REVISIT_BYTES or more and also belongs to a record with a smaller id is a
revisit of the smallest such record; all others are responses.

Digests are verified: different payloads with one digest stop the writing, and
a payload that does not match its digest, or a file that ends within a record,
stops the reading.

Null payloads count as empty; a record without a URL has no Target-URI field.
Repeated ids keep a record each.  A null id never becomes the target of a revisit.
An empty table gives an empty archive.  Columns other than the given ones are
ignored, whatever their names.  A task holds one record at a time, and one batch
of the parts that Spark reads between blank lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.llm.common import stored

REVISIT_BYTES = 100
BREAK = "\r\n\r\n"
_LENGTH = re.compile(rb"^content-length:\s*(\d+)\s*$", re.I | re.M)


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def _headers(records: DataFrame, date: str) -> DataFrame:
    """``record_id, payload_digest, header``: all that precedes each payload."""
    repeated = stored(records.where(F.col("size") >= REVISIT_BYTES).groupBy("payload_digest").agg(
        F.min("record_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-payloads")
    known = records.join(repeated.select("payload_digest", "original"), "payload_digest", "left")
    revisit = ~F.coalesce(F.col("record_id") == F.col("original"), F.col("original").isNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(BREAK))
    header = _fields(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn(F.coalesce(F.col("record_id").cast("string"), F.lit("unknown")))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("WARC-Refers-To", F.when(revisit, _urn(F.col("original")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")))
    return known.select("record_id", "payload_digest", F.concat(header, F.lit(BREAK), http).alias("header"))


def _payload_records(payloads: DataFrame, date: str) -> DataFrame:
    """One resource record per digest, as the lines of a text file."""
    check = F.xxhash64("payload")
    once = payloads.groupBy("payload_digest").agg(
        F.any_value("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"))
    header = _fields(
        ("WARC-Type", F.lit("resource")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:sha256:"), "payload_digest", F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.concat(F.lit("urn:sha256:"), "payload_digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.octet_length("payload").cast("string")))
    clash = F.raise_error(F.concat(F.lit("different payloads have the digest "), "payload_digest"))
    return once.select(F.when(F.col("low") == F.col("high"), F.concat(header, F.lit(BREAK), F.col("payload"))).otherwise(clash).alias("value"))


def _write_text(records: DataFrame, path: str) -> None:
    """A WARC record ends with the bytes that this text file puts after each line."""
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def write_archive(pages: DataFrame, record_id: Column, url: Column, payload: Column, path: str, date: str | None = None) -> None:
    """Write one record per row below ``path``; ``date`` is when they were fetched."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(payload, F.lit(""))
    digest = F.sha2(text, 256).alias("payload_digest")
    records = pages.select(record_id.alias("record_id"), url.alias("url"), F.octet_length(text).cast("long").alias("size"), digest)
    _headers(records, date).write.parquet(f"{path}/headers")
    _write_text(_payload_records(pages.select(text.alias("payload"), digest), date), f"{path}/payloads")


# ------------------------------------------------------------ reading
def parse_records(parts: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record; ``parts`` are what lies between blank lines."""
    held, header, size = bytearray(), b"", None
    for part in parts:
        held += part + BREAK.encode()
        while True:
            if size is None:
                held = held.lstrip(b"\r\n")
                end = held.find(BREAK.encode())
                if end < 0:
                    break
                header = bytes(held[:end])
                size = int(_LENGTH.search(header)[1])
                del held[:end + len(BREAK)]
            if len(held) < size:
                break
            yield header, bytes(held[:size])
            del held[:size]
            size = None
    if size is not None:
        raise ValueError(f"the archive ends within a record: {header[:200]!r}")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        headers, blocks = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(headers, pa.binary()), pa.array(blocks, pa.binary())], ["header", "block"])

    rows, size = [], 0
    for record in parse_records(part.as_py() for b in batches for part in b.column("part")):
        rows.append(record)
        size += len(record[1])
        if size > 8 << 20:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``header, block`` of every record of the gzipped WARC files below ``path``.

    A gzipped file is read by one task from its first byte to its last.
    """
    lines = spark.read.option("lineSep", BREAK).text(path)
    return lines.select(F.col("value").cast("binary").alias("part")).mapInArrow(_parse, "header binary, block binary").select(
        F.col("header").cast("string").alias("header"), "block")


def _field(name: str, pattern: str = r"[^\r\n]*") -> Column:
    return F.regexp_extract("header", rf"(?m)^{name}: ({pattern})", 1)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``payload_digest, payload_bytes, payload``, each checked against its name."""
    found = read_warc(spark, f"{path}/payloads").select(
        _field("WARC-Block-Digest", "sha256:[0-9a-f]+").alias("named"), F.sha2("block", 256).alias("payload_digest"),
        F.octet_length("block").cast("long").alias("payload_bytes"), F.col("block").alias("payload"))
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), "named"))
    digest = F.when(F.col("named") == F.concat(F.lit("sha256:"), "payload_digest"), F.col("payload_digest")).otherwise(wrong)
    return found.select(digest.alias("payload_digest"), "payload_bytes", "payload")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``record_id, record_type, refers_to, header`` and the payload.

    ``refers_to`` is the id, as text, of the record that a revisit repeats.
    """
    headers = spark.read.parquet(f"{path}/headers").select(
        "record_id", "payload_digest", "header", _field("WARC-Type").alias("record_type"),
        F.nullif(_field("WARC-Refers-To", "<urn:record:[^>]*").substr(13, 1 << 20), F.lit("")).alias("refers_to"))
    return headers.join(read_payloads(spark, path), "payload_digest")


def write_warc(records: DataFrame, path: str) -> None:
    """Ordinary WARC files of the records that :func:`read_archive` returns."""
    payload = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    _write_text(records.select(F.concat("header", payload).alias("value")), path)
