"""How the rates table and its counts developed: validity intervals, delays of
deliveries and estimates of counts that are still growing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.functions.weeks import is_valid_year_week, year_week_to_date
from indicast.operators.core import keep_first
from indicast.plans import rates
from indicast.plans.feed_audit import FEED_KEY
from indicast.schemas import RATES_COLUMNS, RATES_KEY


def rates_history(deliveries: DataFrame, records: DataFrame,
                  dedup_keys: Sequence[str] = rates.DEFAULT_DEDUP_KEYS) -> DataFrame:
    """Every version of each rates row, with the time span in which it was current.

    A delivery's row is current until the next delivery of its key or the next
    full load.  Deliveries of one moment count as one, the last deciding.  Spans
    that touch and have equal values are one version; ``updated_at`` is not
    compared.  ``valid_to`` is NULL for current rows.  The rows valid at a moment
    are the rates table as it stood then (:func:`indicast.plans.rates.replay`).

    Everything after the deliveries' first records works on rows of one key, so
    one shuffle on (country_code, date) serves it all.
    """
    spans = rates.delivery_epochs(deliveries).select("delivery_id", "replaced_at")
    manifest = deliveries.select(*rates.DELIVERY_COLUMNS)
    rows = rates.delivered_rows(manifest, records.join(spans, "delivery_id"), dedup_keys, keep=["replaced_at"])
    values = [c for c in RATES_COLUMNS if c not in (*RATES_KEY, "updated_at")]
    # a row that the same moment's full load replaced was never seen
    rows = rows.where(F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("updated_at")))
    rows = keep_first(rows, [*RATES_KEY, "updated_at"], [F.col("delivery_id").desc()])

    in_order = Window.partitionBy(*RATES_KEY).orderBy("updated_at")
    rows = rows.withColumn("value", F.struct(*values)).withColumn(
        "ends", F.least(F.lead("updated_at").over(in_order), F.col("replaced_at")))
    goes_on = F.lag("ends").over(in_order).eqNullSafe(F.col("updated_at")) & F.lag("value").over(in_order).eqNullSafe(F.col("value"))
    rows = rows.withColumn("starts", (~goes_on).cast("int")).withColumn("version", F.sum("starts").over(in_order))
    versions = rows.groupBy(*RATES_KEY, "version").agg(
        F.min("updated_at").alias("valid_from"), F.max_by("ends", "updated_at").alias("valid_to"),
        F.min_by("value", "updated_at").alias("value"))
    return versions.select(*RATES_KEY, "valid_from", "valid_to", *[F.col(f"value.{c}").alias(c) for c in values])


def _weeks_between(first: Column, last: Column) -> Column:
    """Whole weeks from one day to another, rounded down."""
    return F.floor(F.datediff(last, first) / 7)


def delivery_lag(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """How many weeks the newest week of each delivery lies behind its arrival;
    NULL for a delivery without a readable week."""
    newest = records.where(is_valid_year_week("year_week")).groupBy("delivery_id").agg(
        F.max(year_week_to_date("year_week")).alias("newest_date"))
    return deliveries.select("delivery_id", "delivered_at").join(newest, "delivery_id", "left").withColumn(
        "weeks_behind", _weeks_between(F.col("newest_date"), F.to_date("delivered_at")))


def nowcast(deliveries: DataFrame, records: DataFrame, final_after: int = 8) -> DataFrame:
    """Expected final counts of weeks whose latest report is younger than ``final_after`` weeks.

    A key's reports are laid out by their delay, the weeks between the counted
    week and the delivery, with one column for all delays from ``final_after`` on.
    Over keys that have both, the sum of final counts divided by the sum of
    counts at a delay is how much counts of that delay still grow.
    """
    usable = is_valid_year_week("year_week") & F.col("weekly_count").isNotNull() & (F.coalesce("country_code", F.lit("")) != "")
    reports = records.where(usable).join(deliveries.select("delivery_id", "delivered_at"), "delivery_id")
    delay = F.least(_weeks_between(year_week_to_date("year_week"), F.to_date("delivered_at")), F.lit(final_after))
    order = F.struct("delivered_at", "delivery_id", -F.col("record_pos"))      # of one delivery, the first record
    triangle = reports.select(*FEED_KEY, delay.alias("delay_weeks"), order.alias("order"), "weekly_count").groupBy(
        *FEED_KEY, "delay_weeks").agg(F.max_by("weekly_count", "order").alias("weekly_count"))
    of_key = Window.partitionBy(*FEED_KEY)
    final = F.col("delay_weeks") == final_after
    triangle = triangle.withColumn("final_count", F.max(F.when(final, F.col("weekly_count"))).over(of_key)).withColumn(
        "latest_delay", F.max("delay_weeks").over(of_key))

    growth = triangle.where(F.col("final_count").isNotNull() & ~final).groupBy("indicator", "delay_weeks").agg(
        F.try_divide(F.sum("final_count"), F.sum("weekly_count")).alias("factor"))
    growth = growth.select(F.col("indicator").alias("of"), F.col("delay_weeks").alias("at"), "factor")
    young = triangle.where((F.col("latest_delay") < final_after) & (F.col("delay_weeks") == F.col("latest_delay")))
    return young.join(growth, F.col("indicator").eqNullSafe(F.col("of")) & (F.col("delay_weeks") == F.col("at")), "left").select(
        *FEED_KEY, "delay_weeks", "weekly_count", "factor", (F.col("weekly_count") * F.col("factor")).alias("expected_count"))


SCALES = (0.7, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3)     # growth from one week to the next
BLENDS = (0.0, 0.3, 0.5)                         # share of the count before the previous one
SHARPNESS = 10.0                                 # how fast weights fall with past errors


def forecast(latest: DataFrame, indicators: Sequence[str] = ("cases", "deaths")) -> DataFrame:
    """Expected counts of the coming week, and of every past week as they would have been forecast.

    ``latest`` has one row per ``country_code``, ``indicator`` and ``date``.  A
    forecast is a weighted mean of simple ones: each of BLENDS of a series' last
    two counts (if a fortnight apart at most) times each of SCALES.  The weights
    of a week follow from the absolute errors each simple forecast made in all
    countries in earlier weeks, so nothing of a week or later ones enters its
    forecast.  A series' first week has none.  Rows without a count, a country or
    one of ``indicators`` are left out.
    """
    counts = latest.where(F.col("weekly_count").isNotNull() & (F.col("country_code") != "") & F.col("indicator").isin(*indicators)).select(
        "country_code", "indicator", "date", F.col("weekly_count").cast("double").alias("weekly_count"))
    series = Window.partitionBy("country_code", "indicator").orderBy("date")
    week = F.struct("date", "weekly_count")
    coming = F.struct(counts.agg(F.date_add(F.max("date"), 7)).scalar().alias("date"), F.lit(None).cast("double").alias("weekly_count"))
    weeks = counts.withColumn("newest", F.lead("date").over(series).isNull()).select(
        "country_code", "indicator", F.inline(F.when(F.col("newest"), F.array(week, coming)).otherwise(F.array(week))))

    last = weeks.select("*", F.lag("weekly_count").over(series).alias("previous_count"), F.lag("weekly_count", 2).over(series).alias("before"),
                        F.datediff(F.lag("date").over(series), F.lag("date", 2).over(series)).alias("days")).where("previous_count is not null")
    before = F.when(F.col("days") <= 14, F.col("before")).otherwise(F.col("previous_count"))
    simple = [F.greatest(scale * ((1 - blend) * F.col("previous_count") + blend * before), F.lit(0.0)) for scale in SCALES for blend in BLENDS]
    expected = last.withColumn("simple", F.array(*simple))

    # a row per indicator and week, however many countries there are
    errors = expected.groupBy("indicator", "date").agg(*[
        F.sum(F.abs(F.col("simple")[i] - F.col("weekly_count"))).alias(f"error_{i}") for i in range(len(simple))])
    earlier = Window.partitionBy("indicator").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    past = errors.select("indicator", "date", F.array(*[
        F.coalesce(F.sum(f"error_{i}").over(earlier), F.lit(0.0)) for i in range(len(simple))]).alias("past"))
    least = F.greatest(F.array_min("past"), F.lit(1e-9))
    weights = past.withColumn("least", least).select("indicator", "date", F.transform(
        "past", lambda e: F.exp(-SHARPNESS * (e / F.col("least") - 1))).alias("weights"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return expected.join(weights, ["indicator", "date"]).select(
        "country_code", "indicator", "date", "weekly_count", "previous_count",
        (total(F.zip_with("simple", "weights", lambda a, b: a * b)) / total(F.col("weights"))).alias("forecast"))
