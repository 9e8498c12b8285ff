"""Archives are read back record by record and byte by byte."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from indicast.llm import warc_archive
from indicast.session import run_dir

SCHEMA = "page_id long, url string, html string, payload string, size int"


def archived(spark, rows):
    path = run_dir(spark, "test-archive")
    table = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(3)
    warc_archive.write_archive(table, F.col("page_id"), F.col("url"), F.col("html"), path)
    return path


def pages():
    """Made-up pages, many with the bytes that end headers and records."""
    rng = random.Random(5)
    pieces = ["\r\n\r\n", "\r\n", "\r", "\n", "x", "é", "🎉", "WARC/1.1\r\nContent-Length: 5", "\x00"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(300)]
    long = ["y" * 99, "y" * 100, "é" * 50, "z\r\n" * 5000]
    return [(i, f"http://a/{i}", t) for i, t in enumerate([*made, *long, *long, None, ""])]


def test_records_come_back(spark):
    rows = [*pages(), (999, None, "y" * 100), (1000, "http://a/ b\r\nX: 1", "y" * 100)]
    path = archived(spark, rows)
    first: dict[str, int] = {}
    for i, _, t in rows:
        first.setdefault(t or "", i)
    found = {r["record_id"]: r for r in warc_archive.read_archive(spark, path).collect()}
    assert len(found) == len(rows)
    for i, _, text in rows:
        data, r = (text or "").encode(), found[i]
        again = len(data) >= 100 and first[text] != i
        assert bytes(r["payload"]) == data and r["payload_bytes"] == len(data)
        assert r["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", str(first[text])) if again else ("response", None))
    assert warc_archive.read_payloads(spark, path).count() == len(first)


def test_ordinary_warc_files(spark):
    path = archived(spark, pages())
    records = warc_archive.read_archive(spark, path)
    warc_archive.write_warc(records, f"{path}/warc")
    want = {(r["header"] + (r["payload"].decode() if r["record_type"] == "response" else "")).encode() for r in records.collect()}
    got = {r["header"].encode() + b"\r\n\r\n" + r["block"] for r in warc_archive.read_warc(spark, f"{path}/warc").collect()}
    assert got == want


def test_damage_stops_the_reading(spark):
    # a record cut short on purpose, and one whose payload was changed on purpose
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc_archive.parse_records(iter([b"WARC/1.1\r\nContent-Length: 50", b"short"])))
    path = run_dir(spark, "test-archive")
    record = "WARC/1.1\r\nWARC-Block-Digest: sha256:" + "0" * 64 + "\r\nContent-Length: 3\r\n\r\nabc"
    spark.createDataFrame([(record,)], "value string").write.option("lineSep", "\r\n\r\n").text(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_payloads(spark, path).collect()


def test_no_pages_and_repeated_or_missing_ids(spark):
    assert warc_archive.read_archive(spark, archived(spark, [])).count() == 0
    rows = [(1, "u", "w" * 100), (1, "u", "w" * 100), (None, "u", "w" * 100), (2, "u", "w" * 100)]
    found = warc_archive.read_archive(spark, archived(spark, rows)).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r["record_id"], r["record_type"]) for r in found), key=key) == [
        (None, "revisit"), (1, "response"), (1, "response"), (2, "revisit")]
