"""Landed CSV files, read by header name.

Columns are selected by header, never by position (an explicit CSV schema
binds by position), so files may order their columns freely and carry extra
columns.  Spark takes one header for all files it reads together, so files are
grouped by header first.  Everything is read as text and cast by name afterwards.  Plain CSV
is splittable, so large files are read in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.schemas import VACCINATION_MEASURES

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a plain or compressed text file; the rest is not read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = stream if codec is None else codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def _files_by_header(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """The files under ``path``, those with the same header together."""
    groups: dict[str, list[str]] = {}
    for file in sorted(unquote(f) for f in spark.read.text(path).inputFiles()):
        header = _first_line(spark, file)
        if header is not None:      # an empty file has no rows
            groups.setdefault(header, []).append(file)
    return list(groups.values())


def read_csv_by_header(spark: SparkSession, path: str | list[str], columns: Mapping[str, str]) -> DataFrame:
    """Read ``path`` (files, folder or glob) with a header in each file and
    return ``columns`` ({name: spark type}) cast by name; empty fields are NULL."""
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
    parts = [typed_by_name(reader.csv(files), columns) for files in _files_by_header(spark, path) or [path]]
    return reduce(DataFrame.unionAll, parts)


def stream_landed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the ``path`` of each file that lands; contents are not read.

    A stream of CSV rows has one header for all files.  A stream of files lets
    each micro-batch read its own with :func:`read_csv_by_header`.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select("path")


def typed_by_name(raw: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``columns`` of a table of texts, cast."""
    out = []
    for name, dtype in columns.items():
        c = F.col(f"`{name}`")
        if dtype in ("long", "bigint"):
            c = F.coalesce(c.try_cast("long"), c.try_cast("double").try_cast("long"))
        elif dtype != "string":
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return raw.select(*out)


VACCINATION_CSV_COLUMNS = {"date": "string", "location_key": "string", **{m: "long" for m in VACCINATION_MEASURES}}


def read_vaccination_csv(spark: SparkSession, path: str) -> DataFrame:
    """The eight vaccination columns used downstream; others are ignored.
    Malformed dates stay as text; an empty date reads as NULL."""
    return read_csv_by_header(spark, path, VACCINATION_CSV_COLUMNS)
