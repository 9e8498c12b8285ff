"""Rates refresh from landed delivery files, as a restartable stream.

Delivery files (JSON arrays) land in a folder.  A file stream with an
``availableNow`` trigger picks up every file not yet recorded in its
checkpoint, oldest first, and each micro-batch applies its deliveries to the
stored rates table with :func:`indicast.plans.rates.apply_deliveries`.  The
table remembers the delivery of each row and the latest full load, so the result
is that of all deliveries in arrival order, however they are grouped into
batches and runs and in whatever order they land.

Each batch writes a table version marked with its checkpoint and number; a batch
replayed after a crash finds its mark committed and does nothing.  A file that
does not parse, or whose delivery the manifest does not list, stops the run
before anything is recorded, so it is read again next time.  A daily run chains
rates, vaccinations and the global table, retrying a failed step once after a
delay.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicast.plans import rates
from indicast.plans.countries import centroids
from indicast.plans.global_table import refreshed_rows
from indicast.schemas import RATES_COLUMNS, RATES_SCHEMA
from indicast.sinks.progress import add_deliveries, read_progress
from indicast.sinks.store import SnapshotStore, batch_mark
from indicast.sources.feed_json import DEFAULT_ID_PATTERN, delivered_records, delivery_of_file, parse_records
from indicast.streaming import vaccinations as vstream

RATES_TABLE = "covid_19_rates"
GLOBAL_TABLE = "cumulative_number_for_14_days_of_covid_19_cases_per_100000"
_STORED_RATES = T.StructType([*RATES_SCHEMA.fields, T.StructField("delivery_id", T.LongType())])
log = logging.getLogger(__name__)


def landed_records(spark: SparkSession, landing: str, id_pattern: str = DEFAULT_ID_PATTERN,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the records of each delivery file that lands."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_records(reader.load(landing).select(
        delivery_of_file(id_pattern).alias("delivery_id"), delivered_records(F.col("value")).alias("records")))


def listed_deliveries(batch: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest's rows of a batch's deliveries; an unlisted one is an error."""
    ids = batch.select("delivery_id").distinct().join(manifest, "delivery_id", "left")
    rows = ids.collect()
    if unlisted := [r["delivery_id"] for r in rows if r["kind"] is None]:
        raise LookupError(f"deliveries missing from the manifest: {unlisted[:5]}")
    return batch.sparkSession.createDataFrame(rows, ids.schema)


def _apply_batch(store: SnapshotStore, checkpoint: str, manifest: DataFrame, after_batch: Callable[[int], None] | None,
                 dedup_keys, normalize_full_keys: bool):
    def apply(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(store.spark, checkpoint, batch_id)
        if store.has(RATES_TABLE, mark):
            return
        deliveries = listed_deliveries(batch, manifest)
        progress = add_deliveries(store, RATES_TABLE, deliveries)
        stored = store.read_or(RATES_TABLE, store.spark.createDataFrame([], _STORED_RATES))
        store.write(RATES_TABLE, rates.apply_deliveries(
            stored, progress.last_full, deliveries, batch.where("record_pos IS NOT NULL"), dedup_keys=dedup_keys,
            normalize_full_keys=normalize_full_keys), mark=mark)
        if after_batch is not None:
            after_batch(store.versions(RATES_TABLE)[-1])
    return apply


def run_rates_refresh(spark: SparkSession, landing: str, manifest: DataFrame, store: SnapshotStore,
                      checkpoint: str, *, id_pattern: str = DEFAULT_ID_PATTERN,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      after_batch: Callable[[int], None] | None = None,
                      dedup_keys=rates.DEFAULT_DEDUP_KEYS, normalize_full_keys: bool = False):
    """Start (or resume) the refresh stream; returns the ``StreamingQuery``.

    ``manifest`` is the delivery list (delivery_id, kind, delivered_at); each
    delivery's ``delivered_at`` is its load time.  ``id_pattern`` finds the
    delivery in a file's path.  ``after_batch`` runs after each committed table
    version (e.g. to refresh the global table).
    """
    records = landed_records(spark, landing, id_pattern, max_files_per_trigger)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _apply_batch(store, checkpoint, manifest.select(*rates.DELIVERY_COLUMNS), after_batch, dedup_keys, normalize_full_keys)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def rates_table(store: SnapshotStore) -> DataFrame:
    """The stored rates table (empty before the first delivery)."""
    return store.read_or(RATES_TABLE, store.spark.createDataFrame([], _STORED_RATES)).select(*RATES_COLUMNS)


def with_retry(step: Callable[[], object], name: str, retries: int = 1, delay_seconds: float = 300.0,
               sleep: Callable[[float], None] = time.sleep):
    """Run ``step``; on failure wait ``delay_seconds`` and retry up to ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return step()
        except Exception:
            if attempt == retries:
                raise
            log.warning("%s failed (attempt %d); retrying in %.0fs", name, attempt + 1, delay_seconds)
            sleep(delay_seconds)


def daily_run(steps: list[tuple[str, Callable[[], object]]], retries: int = 1, delay_seconds: float = 300.0,
              sleep: Callable[[float], None] = time.sleep) -> list[object]:
    """Run named steps in order (rates, then vaccinations, then the global
    table), each retried once after five minutes by default; a step that
    still fails stops the run."""
    return [with_retry(fn, name, retries, delay_seconds, sleep) for name, fn in steps]


def refresh_global_table(store: SnapshotStore, profiles: DataFrame, code_map: DataFrame, shapes: DataFrame, now=None) -> None:
    """Bring the stored global table up to the stored rates and vaccinations.

    ``now`` is by default the time of the latest applied delivery.  Every key of
    the rates table gets a new row, so the table is replaced: merging into the
    old one could only keep rows that a full delivery has removed.
    """
    latest = read_progress(store, RATES_TABLE).latest
    if now is None and latest is None:
        return
    store.write(GLOBAL_TABLE, refreshed_rows(
        rates_table(store), profiles, vstream.rollup_table(store, code_map), centroids(shapes), now or latest[0]))


def run_daily_refresh(spark: SparkSession, *, feed_landing: str, manifest: DataFrame, vaccination_landing: str,
                      profiles: DataFrame, code_map: DataFrame, shapes: DataFrame, root: str,
                      vaccination_format: str = "csv", id_pattern: str = DEFAULT_ID_PATTERN, now=None,
                      max_files_per_trigger: int | None = None, refresh_global_each_batch: bool = False, retries: int = 1,
                      delay_seconds: float = 300.0, sleep: Callable[[float], None] = time.sleep) -> SnapshotStore:
    """The daily run from one entry point: rates, then vaccinations, then the
    global table; each step retried once after five minutes by default.

    Tables live below ``<root>/tables`` and stream checkpoints below
    ``<root>/checkpoints``; rerunning picks up only files not yet applied.  The
    tables are the same however files are grouped into runs.  With
    ``refresh_global_each_batch`` the global table is also refreshed after every
    applied rates batch.  ``vaccination_format`` is ``csv`` or ``parquet``.
    Returns the table store.
    """
    store = SnapshotStore(spark, f"{root.rstrip('/')}/tables")
    checkpoints = f"{root.rstrip('/')}/checkpoints"
    refresh_global = lambda _version=None: refresh_global_table(store, profiles, code_map, shapes, now)
    steps = [
        ("rates", lambda: run_rates_refresh(
            spark, feed_landing, manifest, store, f"{checkpoints}/rates", id_pattern=id_pattern,
            max_files_per_trigger=max_files_per_trigger, after_batch=refresh_global if refresh_global_each_batch else None,
        ).awaitTermination()),
        ("vaccinations", lambda: vstream.run_rollup(
            spark, vaccination_landing, store, f"{checkpoints}/vaccinations", vaccination_format, max_files_per_trigger,
        ).awaitTermination()),
        ("global table", refresh_global),
    ]
    daily_run(steps, retries, delay_seconds, sleep)
    return store
