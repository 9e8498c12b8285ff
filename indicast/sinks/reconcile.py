"""Read-back reconciliation of a written table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def reconcile(written: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: source_rows, table_rows, missing_rows, extra_rows.

    ``missing_rows`` counts written rows with no equal row in the table and
    ``extra_rows`` the reverse, as multisets over all columns with NULL equal
    to NULL.  A faithful write gives 0 and 0.  Equal rows of both sides are
    counted together, so each side is read once.
    """
    cols = written.columns
    both = written.select(*cols, F.lit(1).alias("__written"), F.lit(0).alias("__stored")).unionAll(
        read_back.select(*cols, F.lit(0), F.lit(1)))
    per_row = both.groupBy(*cols).agg(F.sum("__written").alias("w"), F.sum("__stored").alias("s"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_row.agg(
        total(F.col("w")).alias("source_rows"), total(F.col("s")).alias("table_rows"),
        total(F.greatest(F.col("w") - F.col("s"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("s") - F.col("w"), F.lit(0))).alias("extra_rows"))


def fingerprint(columns: list[str]) -> list[Column]:
    """Order-independent multiset fingerprint: row count and two sums of
    row hashes (decimal sums, so they cannot overflow)."""
    cols = [F.col(f"`{c}`") for c in columns]
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(20,0)")), F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce(F.sum(F.hash(*cols).cast("decimal(20,0)")), F.lit(0).cast("decimal(38,0)")).alias("h2"),
    ]


def write_verified(write, df: DataFrame) -> str:
    """Write ``df`` with ``write(df) -> path`` and verify the read-back.

    The fingerprint of the written rows is collected by ``observe`` during
    the write itself, so the source plan runs once; the read-back is a plain
    scan.  Only on a mismatch is the exact multiset difference computed for
    the error message.
    """
    spark = df.sparkSession
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    path = write(df.observe(obs, *fingerprint(df.columns)))
    sent = obs.get
    back = spark.read.parquet(path).select(*df.columns)
    got = back.agg(*fingerprint(df.columns)).first().asDict()
    if any(sent[k] != got[k] for k in ("rows", "h1", "h2")):
        detail = reconcile(df, back).first().asDict()
        raise RuntimeError(f"read-back of {path} differs from the written rows: {detail}")
    return path
