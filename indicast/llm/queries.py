"""The corpus operators as queries over a folder of tables.

Each function takes (spark, folder) and reads ``documents.parquet``,
``pages.parquet`` or ``embeddings.parquet`` in the folder whole.  The operators
keep texts, spans and positions; the queries report them per row, with digests
where a column would repeat a whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.llm import (bpe, exact_dedup, fingerprints, line_dedup, packing, secret_scan, sharding, simhash,
                          substring_dedup, toxicity, warc_archive, whitening)
from indicast.llm.common import read_documents, stored
from indicast.session import run_dir

FOLDS = 5


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repository() -> Column:
    """Each source keeps one repository per language."""
    return F.concat_ws("/", "source", "lang")


def held_out(doc_id: Column) -> Column:
    """One document in FOLDS is kept from learning, for measuring."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == 0, F.lit(False))


def labelled_examples(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled documents to learn from.

    They are chosen by id before any text is read, and stored, so that Spark can
    see how few they are."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = stored(toxicity.choose_examples(labels.join(docs.select("doc_id"), "doc_id", "left_semi")), "chosen-examples")
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each text; opaque tokens count when they look live."""
    docs = read_documents(spark, folder)
    return secret_scan.span_report(secret_scan.scan_secrets(
        docs, F.col("text"), F.col("source"), repository(), {"doc_id": F.col("doc_id")}))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, judged by its nearest labelled examples."""
    docs = read_documents(spark, folder)
    scored = toxicity.score_documents(docs, F.col("doc_id"), F.col("text"), labelled_examples(spark, docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest", "neighbours", "evidence")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal texts stays (the latest document), and how many share it."""
    return exact_dedup.mark_duplicates(read_documents(spark, folder), F.col("doc_id"), F.col("text"), keep="largest")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each text, and the text decoded from them."""
    return bpe.encode_digests(read_documents(spark, folder), F.col("doc_id"), F.col("text"), _tokenizer("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes that never part equal texts."""
    placed = sharding.shard_documents(read_documents(spark, folder), F.col("doc_id"), F.col("text"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each tokenised document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, folder), F.col("doc_id"), F.col("text"), _tokenizer("word_bpe_49k.json"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each text that repeat an earlier line, up to one word."""
    found = line_dedup.repeated_lines(read_documents(spark, folder), F.col("doc_id"), F.col("text"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and the group of near copies each text belongs to."""
    return simhash.fingerprint_report(simhash.near_duplicates(read_documents(spark, folder), F.col("doc_id"), F.col("text")))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_edits(read_documents(spark, folder), F.col("doc_id"), F.col("text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text repeats earlier passages of 100 bytes, and a digest of the rest."""
    return substring_dedup.remove_repeats(read_documents(spark, folder), F.col("doc_id"), F.col("text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from a web archive written for it."""
    pages, path = spark.read.parquet(f"{folder}/pages.parquet"), run_dir(spark, "web-archive")
    warc_archive.write_archive(pages, F.col("page_id"), F.col("url"), F.col("html"), path)
    return warc_archive.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the eight directions of most variance, scaled to unit variance."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return whitening.whiten(rows, F.col("vec_id"), whitening.fixed_point(F.col("embedding")))
