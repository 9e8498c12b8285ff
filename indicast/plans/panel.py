"""Tables that analyses start from: a vaccination series per country without gaps
or double counts, a panel of countries and weeks, and one row per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.functions.dates import parse_iso_date
from indicast.functions.text import location_prefix, strip_unicode
from indicast.plans.analysis import INDICATORS
from indicast.plans.feed_audit import COUNTRY_CODE_PATTERN
from indicast.plans.matching import match_names
from indicast.plans.vaccinations import convert_codes
from indicast.schemas import VACCINATION_MEASURES

TOTALS = [m for m in VACCINATION_MEASURES if m.startswith("cumulative_")]


def _changes(values: Column, keys: list[str], day: str) -> Column:
    """By how much each known value differs from the last known one before it."""
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return values - F.coalesce(F.last(values, ignorenulls=True).over(before), F.lit(0))


def vaccination_series(rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """Cumulative vaccinations per location prefix and day, without gaps.

    For each measure only the topmost reporting locations count: a region where
    its country does not report, an area where neither does.  A location keeps its
    latest figure until the next one.  Its figures become changes, which are added
    up by day first and over time last, so no location is repeated for each day.
    """
    used = rows.where("location_key IS NOT NULL").withColumn("day", parse_iso_date("date")).where("day IS NOT NULL")

    locations = used.groupBy("location_key").agg(*[F.max(F.col(m).isNotNull()).alias(m) for m in TOTALS])
    parts = F.split("location_key", "_")
    # each location beside itself and its parents; a place's own row tells the others there whether it reports
    places = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "_"))
    own, at_place = F.col("place") == F.col("location_key"), Window.partitionBy("place")
    reports = locations.withColumn("place", F.explode(places)).select(
        "location_key", own.alias("own"), *[F.max(F.when(own, F.col(m))).over(at_place).alias(m) for m in TOTALS])
    counts = reports.groupBy("location_key").agg(*[
        (F.max(F.col("own") & F.col(m)) & ~F.coalesce(F.max(~F.col("own") & F.col(m)), F.lit(False))).alias(f"{m}_counts") for m in TOTALS])

    daily = used.groupBy("location_key", "day").agg(*[F.max(m).alias(m) for m in TOTALS])
    changes = daily.select("location_key", "day", *[_changes(F.col(m), ["location_key"], "day").alias(m) for m in TOTALS])
    by_day = changes.join(counts, "location_key").groupBy(location_prefix("location_key").alias("prefix"), "day").agg(
        *[F.sum(F.when(F.col(f"{m}_counts"), F.col(m))).alias(m) for m in TOTALS])

    of_prefix = Window.partitionBy("prefix")
    in_order = of_prefix.orderBy("day")
    until_then = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = by_day.select("prefix", "day", F.lead("day").over(in_order).alias("next"), *[
        F.when(F.count(m).over(of_prefix) > 0, F.coalesce(F.sum(m).over(until_then), F.lit(0))).alias(m) for m in TOTALS])
    # a day's totals hold until the next day with rows
    series = known.withColumn("date", F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))))
    return convert_codes(series, code_map).select("prefix", "date", "country_code", *TOTALS)


def country_weeks(latest: DataFrame, series: DataFrame) -> DataFrame:
    """Counts and coverage of each country on every feed date between its first and last.

    Running totals, population and vaccinations are the latest known up to the
    date.  Vaccination figures join as changes on their own days and are summed in
    the same ordered pass, so that several prefixes of one country add up.
    """
    weekly = latest.where((F.coalesce("country_code", F.lit("")) != "") & F.col("indicator").isin(*INDICATORS))
    of = lambda indicator, column: F.max(F.when(F.col("indicator") == indicator, F.col(column)))
    counts = weekly.groupBy("country_code", "date").agg(
        of("cases", "weekly_count").alias("cases"), of("deaths", "weekly_count").alias("deaths"),
        of("cases", "cumulative_count").alias("cumulative_cases"), of("deaths", "cumulative_count").alias("cumulative_deaths"),
        F.max("population").alias("population"))
    spans = counts.groupBy("country_code").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    feed_dates = counts.select(F.collect_set("date")).scalar()     # one entry a week, whatever the number of rows
    calendar = spans.withColumn("dates", feed_dates).select("country_code", F.explode(
        F.filter("dates", lambda d: (d >= F.col("first")) & (d <= F.col("last")))).alias("date"))
    weeks = calendar.join(counts, ["country_code", "date"], "left").withColumn("is_week", F.lit(True))

    total = "cumulative_persons_fully_vaccinated"
    changes = series.select("country_code", "date", _changes(F.col(total), ["prefix"], "date").alias("vaccinated")).where(
        "vaccinated IS NOT NULL").groupBy("country_code", "date").agg(F.sum("vaccinated").alias("vaccinated"))
    # on one day, the vaccinations come before the week
    until_then = Window.partitionBy("country_code").orderBy("date", F.col("is_week").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = lambda column: F.last(column, ignorenulls=True).over(until_then).alias(column)
    panel = weeks.unionByName(changes, allowMissingColumns=True).select(
        "country_code", "date", "is_week", known("population"), "cases", "deaths", known("cumulative_cases"),
        known("cumulative_deaths"), F.sum("vaccinated").over(until_then).alias("fully_vaccinated"))
    return panel.where("is_week").drop("is_week").withColumn(
        "coverage", F.try_divide(F.col("fully_vaccinated") * 100.0, F.col("population")))


def country_dimension(latest: DataFrame, attributes: DataFrame, code_map: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per well-formed country code of the feed, the code map or the shapes.

    A country's feed names lead to an attribute row by equality or, failing that,
    by :func:`indicast.plans.matching.match_names`; only a single destination
    counts.  Attributes that the file lists with different values stay NULL, as do
    coordinates of a code with several shapes.
    """
    well_formed = F.col("country_code").rlike(COUNTRY_CODE_PATTERN)
    spelled = latest.where(well_formed).groupBy("country_code", strip_unicode("country").alias("name")).agg(F.max("date").alias("last"))
    iso2 = code_map.select(F.col("iso3").alias("country_code"), "iso2").groupBy("country_code").agg(F.min("iso2").alias("iso2"))
    places = centroids.groupBy(F.col("iso_a3").alias("country_code")).agg(
        F.count(F.lit(1)).alias("shapes"), F.first("country_long").alias("x"), F.first("country_lat").alias("y"))
    codes = spelled.select("country_code").union(iso2.select("country_code")).union(places.select("country_code")).where(well_formed).distinct()

    names = spelled.where("name IS NOT NULL")
    # the latest name, then the smallest: min_by picks the least (days back, name)
    shown = names.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("feed_names"),
        F.min_by("name", F.struct(-F.unix_date("last"), F.col("name"))).alias("country"))

    known = attributes.where("country IS NOT NULL").select(F.col("country").alias("name"), F.col("country").alias("same")).distinct()
    distinct_names = names.select("name").distinct().join(known, "name", "left")
    proposed = match_names(distinct_names.where("same IS NULL").select(F.col("name").alias("country")), attributes)
    leads = distinct_names.where("same IS NOT NULL").select("name", F.col("same").alias("to")).union(
        proposed.where("profile_country IS NOT NULL").select("country", "profile_country"))
    reached = names.join(leads, "name").groupBy("country_code").agg(F.min("to").alias("profile_country"), F.max("to").alias("other"))
    reached = reached.where("profile_country = other").drop("other")

    columns = [c for c in attributes.columns if c != "country"]
    agreed = attributes.groupBy(F.col("country").alias("profile_country")).agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns])
    one_place = F.col("shapes") == 1
    return codes.join(iso2, "country_code", "left").join(shown, "country_code", "left").join(reached, "country_code", "left").join(
        agreed, "profile_country", "left").join(places, "country_code", "left").select(
        "country_code", "iso2", "country", F.coalesce("feed_names", F.lit(0).cast("long")).alias("feed_names"), "profile_country",
        *columns, F.when(one_place, F.col("x")).alias("country_long"), F.when(one_place, F.col("y")).alias("country_lat"))
