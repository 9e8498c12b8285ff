"""Feed deliveries: one JSON file per delivery, holding an array of records.

Each file is read whole (``wholetext``) so the position of every record in
its array is known; ``posexplode`` turns the array into rows numbered from 0.
A single file therefore stays in one task; parallelism comes from the many
delivery files.  Fields are parsed as text first and cast by name, because a
quoted number would silently become NULL under a numeric JSON schema, and
JSON objects may list their fields in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicast.schemas import FEED_FIELDS

DEFAULT_ID_PATTERN = r"(\d+)\.json$"

_AS_TEXT = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n, _ in FEED_FIELDS]))


def _typed(c, dtype: T.DataType):
    if isinstance(dtype, T.LongType):
        # '5848202' and '5848202.0' both read as long; larger magnitudes
        # than 2**53 keep full precision through the direct cast.
        return F.coalesce(c.try_cast("long"), c.try_cast("double").try_cast("long"))
    if isinstance(dtype, T.DoubleType):
        return c.try_cast("double")
    return c


def delivered_records(value: Column) -> Column:
    """The records of a file's text; a file that does not parse stops the job."""
    broken = F.raise_error(F.concat(F.lit("not a JSON array of records: "), F.col("_metadata.file_path")))
    return F.coalesce(F.from_json(value, _AS_TEXT), broken)


def delivery_of_file(id_pattern: str = DEFAULT_ID_PATTERN) -> Column:
    """The delivery that a file's path names, by the pattern's first group."""
    return F.regexp_extract(F.col("_metadata.file_path"), id_pattern, 1).try_cast("long")


def parse_records(files: DataFrame) -> DataFrame:
    """Rows of ``delivery_id, records``; a file without records keeps one row
    whose ``record_pos`` is NULL."""
    rows = files.select("delivery_id", F.posexplode_outer("records").alias("record_pos", "r"))
    return rows.select(
        "delivery_id",
        F.col("record_pos").cast("long").alias("record_pos"),
        *[_typed(F.col(f"r.{n}"), t).alias(n) for n, t in FEED_FIELDS],
    )


def read_feed_files(spark: SparkSession, path: str, id_pattern: str = DEFAULT_ID_PATTERN) -> DataFrame:
    """Rows of every delivery file under ``path`` (a folder or glob).

    ``delivery_id`` is taken from the file's path with ``id_pattern`` (first
    group), ``record_pos`` is the position in the file's array.  Values are
    returned as delivered: nothing is filled, truncated or deduplicated.
    """
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path).select(
        delivery_of_file(id_pattern).alias("delivery_id"), delivered_records(F.col("value")).alias("records"))
    return parse_records(files).where("record_pos IS NOT NULL")
