"""Running country-and-day vaccination roll-up over landing files.

Each micro-batch adds the sums of its own rows, by (date, prefix), to the
stored roll-up and writes the result as a new version marked with the batch.
A batch replayed after a restart finds its mark and adds nothing, so rows are
neither lost nor counted twice.  A row for an old date still updates that
date.  The table is bounded by the number of dates and prefixes, not by rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicast.plans.vaccinations import convert_codes, measures_by_prefix
from indicast.schemas import VACCINATION_MEASURES
from indicast.sinks.store import SnapshotStore, batch_mark
from indicast.sources.landed_csv import VACCINATION_CSV_COLUMNS, read_csv_by_header, stream_landed_files

ROLLUP_TABLE = "vaccination_rollup"

VACCINATION_ROW_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("location_key", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in VACCINATION_MEASURES]
)

_ROLLUP_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("prefix", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in VACCINATION_MEASURES]
)


def _add_batches(store: SnapshotStore, checkpoint: str, rows_of: Callable[[DataFrame], DataFrame]):
    def add(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(store.spark, checkpoint, batch_id)
        if store.has(ROLLUP_TABLE, mark):
            return
        known = store.read_or(ROLLUP_TABLE, store.spark.createDataFrame([], _ROLLUP_SCHEMA))
        both = known.unionByName(measures_by_prefix(rows_of(batch)))     # summed together, in one shuffle
        sums = both.groupBy("date", "prefix").agg(*[F.sum(m).alias(m) for m in VACCINATION_MEASURES])
        store.write(ROLLUP_TABLE, sums, mark=mark)
    return add


def run_rollup(spark: SparkSession, source: str, store: SnapshotStore, checkpoint: str,
               source_format: str = "parquet", max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Start (or resume) the roll-up over files landing in ``source``.

    CSV files may order their columns differently; each is read by its own
    header.  With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running.  Returns the ``StreamingQuery``.
    """
    if source_format == "csv":
        landed = stream_landed_files(spark, source, max_files_per_trigger)
        rows_of = lambda files: read_csv_by_header(spark, [r["path"] for r in files.collect()], VACCINATION_CSV_COLUMNS)
    else:
        reader = spark.readStream.schema(VACCINATION_ROW_SCHEMA).format(source_format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        landed, rows_of = reader.load(source), lambda rows: rows
    writer = landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_add_batches(store, checkpoint, rows_of))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rollup_table(store: SnapshotStore, code_map: DataFrame) -> DataFrame:
    """The stored roll-up as the prepared vaccinations table: ISO3 code (or
    'not found') and the six measures, 0 where every value was NULL."""
    empty = store.spark.createDataFrame([], _ROLLUP_SCHEMA)
    table = store.read_or(ROLLUP_TABLE, empty)
    coded = convert_codes(table, code_map)
    return coded.select(
        "date", "country_code", *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in VACCINATION_MEASURES]
    )
