"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.session import run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage before a result is used several times: a lost executor
    then costs a re-read, not a recomputation, and values that depend on the
    partitioning (generated row numbers) stay fixed.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like :func:`stored`, with the rows of each ``key`` in one bucket.

    Later joins and groupings by ``key`` read the buckets in place and do not
    shuffle these rows again.  There are as many buckets as shuffle partitions.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, label)
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(name, path=path)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")                     # its name only: the files are outside the warehouse
    return rows


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
