"""Each stage of the document pipeline on a few made-up documents, and the whole
run on small and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from indicast.llm.common import DOCUMENT_COLUMNS
from indicast.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, start=0):
    rows = [(start + i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with toxic ones, near copies, a shared line and a credential."""
    texts = [f"{prose(i)} {'vilewords ' * 3 if i % 4 == 0 else ''}{prose(i + 1000, 10)}" for i in range(120)]
    texts += [texts[1] + " more", None, "", f"{prose(501)} password = hunter2-made-up {prose(502)}"]
    path = run_dir(spark, "pipeline-test")
    frame(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == DOCUMENT_COLUMNS
    assert {r["doc_id"] for r in left.collect()} == {i for i in range(124) if i >= 120 or i % 4}


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    texts = [prose(1, 400), prose(2, 400), prose(1, 400) + " end", prose(1, 400), None]
    left = corpus_pipeline.drop_near_duplicates(spark, frame(spark, texts, 10), folder)
    assert {r["doc_id"] for r in left.collect()} == {10, 11, 14}


def test_secrets_are_masked(spark, folder):
    # a made-up credential
    found = corpus_pipeline.mask_secrets(spark, frame(spark, ["a token=abcdef123 b", "none", None]), folder).orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in found] == [("a [SECRET] b", 12), ("none", 4), (None, None)]


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert ids == {i for i in range(120) if i % 4} | {121, 123}      # 122 is empty like 121
    by_sequence = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert by_sequence and max(r["n"] for r in by_sequence) <= 2048


def test_no_documents(spark):
    path = run_dir(spark, "pipeline-test")
    frame(spark, []).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
