"""A declared table with typed, length-limited columns.

Spark enforces ``VARCHAR(n)`` on insert by failing the whole write.  Rows are
therefore checked first: rows that fit are inserted, the rest go to a
quarantine with the first limit they break, and nothing is truncated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The declared rates table: (name, SQL type, character limit or None).
RATES_DDL_COLUMNS: Sequence[tuple[str, str, int | None]] = (
    ("country", "VARCHAR(100)", 100),
    ("country_code", "VARCHAR(3)", 3),
    ("continent", "VARCHAR(100)", 100),
    ("population", "BIGINT", None),
    ("indicator", "VARCHAR(50)", 50),
    ("year_week", "VARCHAR(50)", 50),
    ("source", "VARCHAR(50)", 50),
    ("note", "VARCHAR(50)", 50),
    ("weekly_count", "INT", None),
    ("cumulative_count", "INT", None),
    ("rate_14_day", "DOUBLE", None),
    ("date", "DATE", None),
)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def limit_violation(columns=RATES_DDL_COLUMNS) -> Column:
    """The first declared limit a row breaks, or NULL when it fits.
    Lengths count characters, not bytes; NULL always fits."""
    checks = []
    for name, sql_type, limit in columns:
        if limit is not None:
            checks.append((F.char_length(F.col(name)) > limit, f"{name} longer than {limit} characters"))
        elif sql_type == "INT":
            c = F.col(name)
            checks.append(((c < _INT_MIN) | (c > _INT_MAX), f"{name} outside 32-bit range"))
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def store_typed(spark: SparkSession, rows: DataFrame, table: str, location: str,
                columns=RATES_DDL_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Declare a new ``table`` at ``location``, insert the fitting rows and
    return (stored table, rejected rows with ``reason``)."""
    ddl = ", ".join(f"`{n}` {t}" for n, t, _ in columns)
    # Creation fails if ``table`` already exists: an existing table is never
    # dropped or overwritten here.
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{location}'")
    checked = rows.withColumn("reason", limit_violation(columns))
    fitting = checked.where(F.col("reason").isNull()).select(
        *[F.col(n).cast(t.split("(")[0].replace("VARCHAR", "STRING")).alias(n) for n, t, _ in columns]
    )
    fitting.write.insertInto(table)
    rejected = checked.where(F.col("reason").isNotNull())
    return spark.table(table), rejected
