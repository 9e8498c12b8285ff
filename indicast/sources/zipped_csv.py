"""CSV files packed in zip archives.

Archives are listed with the ``binaryFile`` source and unpacked on the
executors with ``mapInPandas``; each archive is one task (zip is not
splittable), so many archives read in parallel.  The CSV member is parsed by
header name, every field as text, an empty field as NULL; leading and
trailing spaces, tabs and decimal commas are kept exactly.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _unpack(columns: list[str], member_suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for blob in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(blob))) as zf:
                    for member in zf.namelist():
                        if not member.lower().endswith(member_suffix):
                            continue
                        with zf.open(member) as fh:
                            frame = pd.read_csv(
                                fh, dtype=str, keep_default_na=False, na_values=[""],
                                skipinitialspace=False, encoding="utf-8",
                            )
                        missing = [c for c in columns if c not in frame.columns]
                        if missing:
                            raise ValueError(f"{member}: header lacks {missing}")
                        out = frame[columns].astype(object)
                        yield out.where(out.notna(), None)
    return run


def read_zipped_csv(spark: SparkSession, path: str, columns: Mapping[str, str],
                    member_suffix: str = ".csv", pattern: str = "*.zip") -> DataFrame:
    """Rows of every CSV member of the zip archives under ``path`` whose file
    names match ``pattern``, with ``columns`` ({header: spark type}) selected by header name and cast."""
    names = list(columns)
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    blobs = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("content")
    text = blobs.mapInPandas(_unpack(names, member_suffix), text_schema)
    out = []
    for name, dtype in columns.items():
        c = F.col(f"`{name}`")
        if dtype in ("long", "bigint"):
            c = F.coalesce(c.try_cast("long"), c.try_cast("double").try_cast("long"))
        elif dtype != "string":
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return text.select(*out)
