"""Alerts on high case rates, kept up to date while deliveries land.

The stream stores one reading per delivery and country: the newest 14-day case
rate it brings.  Alerts are runs of high readings in arrival order, so they follow
from the stored readings, whatever the order and grouping in which files landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicast.functions.weeks import is_valid_year_week, year_week_to_date
from indicast.plans.rates import DELIVERY_COLUMNS
from indicast.sinks.store import SnapshotStore, batch_mark
from indicast.sources.feed_json import DEFAULT_ID_PATTERN
from indicast.streaming.refresh import landed_records, listed_deliveries

READINGS_TABLE = "case_rate_readings"
THRESHOLD = 200.0
_READINGS = "delivery_id long, delivered_at timestamp_ntz, country_code string, date date, rate double"


def readings(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Per delivery and country code, the case rate of its latest week (of equal
    weeks, the first record's)."""
    usable = (F.col("indicator") == "cases") & F.col("rate_14_day").isNotNull() & is_valid_year_week("year_week")
    dated = records.where(usable & (F.coalesce("country_code", F.lit("")) != "")).withColumn("date", year_week_to_date("year_week"))
    newest = dated.groupBy("delivery_id", "country_code").agg(
        F.max("date").alias("date"), F.max_by("rate_14_day", F.struct("date", -F.col("record_pos"))).alias("rate"))
    return newest.join(deliveries.select("delivery_id", "delivered_at"), "delivery_id").select(
        "delivery_id", "delivered_at", "country_code", "date", "rate")


def find_alerts(found: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per alert: it opens with a reading at or above ``threshold`` and
    closes with the country's next one below.

    A reading counts unless an earlier delivery had one for a later date.  Each
    country has at most one reading per delivery, and only rows of one country meet.
    """
    in_order = Window.partitionBy("country_code").orderBy("delivered_at", "delivery_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    counted = found.withColumn("newest", F.max("date").over(before)).where("newest IS NULL OR newest <= date")
    high = F.col("rate") >= threshold
    # a reading below ends the run that it follows
    runs = counted.withColumn("high", high).withColumn(
        "run", F.coalesce(F.sum(F.when(~F.col("high"), 1)).over(before), F.lit(0)))
    order = F.struct("delivered_at", "delivery_id")
    first = lambda column: F.min_by(column, F.when(F.col("high"), order))
    last = lambda column: F.max(F.when(~F.col("high"), F.col(column)))
    return runs.groupBy("country_code", "run").agg(
        first("delivery_id").alias("opened_by"), first("delivered_at").alias("opened_at"), first("date").alias("date"),
        F.max(F.when(F.col("high"), F.col("rate"))).alias("peak_rate"),
        last("delivery_id").alias("closed_by"), last("delivered_at").alias("closed_at"),
    ).where("peak_rate IS NOT NULL").drop("run")


def run_rate_watch(spark: SparkSession, landing: str, manifest: DataFrame, store: SnapshotStore, checkpoint: str, *,
                   id_pattern: str = DEFAULT_ID_PATTERN, max_files_per_trigger: int | None = None):
    """Start (or resume) the stream of readings; it stops when all files present are taken."""
    known = manifest.select(*DELIVERY_COLUMNS)

    def add(batch: DataFrame, batch_id: int) -> None:
        mark = batch_mark(spark, checkpoint, batch_id)
        if not store.has(READINGS_TABLE, mark):
            stored = store.read_or(READINGS_TABLE, spark.createDataFrame([], _READINGS))
            store.write(READINGS_TABLE, stored.unionByName(readings(listed_deliveries(batch, known), batch)), mark=mark)

    records = landed_records(spark, landing, id_pattern, max_files_per_trigger)
    return records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start()


def rate_alerts(store: SnapshotStore, threshold: float = THRESHOLD) -> DataFrame:
    """All alerts up to the last landed delivery; open ones have no closing delivery."""
    return find_alerts(store.read_or(READINGS_TABLE, store.spark.createDataFrame([], _READINGS)), threshold)
