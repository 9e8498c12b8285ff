"""From raw documents to packed training sequences.

Five stages run one after the other.  Each reads what the one before has
written and returns documents again; the last returns packed token pieces.

    toxicity         drops texts that their nearest labelled examples call toxic
    line dedup       removes lines that repeat an earlier line up to one word,
                     and texts of which nothing but blank lines is left
    near duplicates  keeps one document of each group of near copies
    secret scan      masks live-looking credentials
    packing          tokenises and packs into sequences of 2048 tokens

Documents without an id are never dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.llm import line_dedup, packing, secret_scan, simhash, toxicity
from indicast.llm.common import DOCUMENT_COLUMNS, read_documents, stored
from indicast.llm.queries import labelled_examples, repository


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    scored = toxicity.score_documents(docs, F.col("doc_id"), F.col("text"), labelled_examples(spark, docs, folder))
    toxic = stored(scored.where("score >= 0.5").select("doc_id"), "toxic-ids")  # so that Spark can see their size
    return docs.join(toxic, "doc_id", "left_anti").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = line_dedup.repeated_lines(docs, F.col("doc_id"), F.col("text")).where(F.size("removed") > 0)
    removed = found.select("doc_id", "removed").dropDuplicates(["doc_id"])
    joined = docs.select(DOCUMENT_COLUMNS).join(removed, "doc_id", "left")
    changed = joined.withColumn("left", F.when(
        F.col("removed").isNotNull(), line_dedup.without_lines(F.col("text"), F.col("removed"))))
    return (changed.where(F.col("left").isNull() | line_dedup.has_text(F.col("left")))
            .withColumn("text", F.coalesce("left", "text"))
            .withColumn("n_chars", F.when(F.col("left").isNull(), F.col("n_chars")).otherwise(F.length("text")))
            .select(DOCUMENT_COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text"))
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = secret_scan.scan_secrets(docs, F.col("text"), F.col("source"), repository(),
                                     {c: F.col(c) for c in DOCUMENT_COLUMNS})
    masked = found.withColumn("masked", secret_scan.masked(F.col("text"), F.col("spans")))
    changed = ~F.col("masked").eqNullSafe(F.col("text"))
    return (masked.withColumn("n_chars", F.when(changed, F.length("masked")).otherwise(F.col("n_chars")))
            .withColumn("text", F.col("masked")).select(DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, F.col("doc_id"), F.col("text"), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage over ``<folder>/documents.parquet``; each result is stored."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
