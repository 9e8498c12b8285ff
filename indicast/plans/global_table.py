"""The 39-column global table and its publication.

Rates rows are enriched by three left joins in a fixed order: country
attributes by stripped name (NULL-safe, case-sensitive), the same day's
vaccination totals by (country_code, date), and the country centroid by
code.  Repeated right-side keys multiply rows and unmatched rows get NULLs;
nothing checks cardinality, which :mod:`indicast.plans.reports` audits.

The attribute file and the shapes are fixed-size lookups, and the vaccination
roll-up is bounded by countries x days (it is aggregated before the join).
Spark picks each join strategy from the actual sizes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.functions.text import strip_unicode
from indicast.operators.core import fill_nulls, keep_first, upsert
from indicast.plans.countries import profiles_for_join
from indicast.schemas import (
    GLOBAL_COLUMNS,
    GLOBAL_KEY,
    GLOBAL_NUMERIC_FILL,
    GLOBAL_TEXT_FILL,
    VACCINATION_MEASURES,
)

DEFAULT_NOW = _dt.datetime(2024, 1, 1, 0, 0, 0)
DEFAULT_VIEW = "cumulative_number_for_14_days_of_covid_19_cases_per_100000_view"


def enrich(rates: DataFrame, profiles: DataFrame, vaccinations: DataFrame, centroids: DataFrame) -> DataFrame:
    """Rates joined to attributes, vaccinations and centroids (all left joins).

    Keeps the rates ``updated_at`` as ``rates_updated_at``; the published
    ``updated_at`` is stamped by the caller.
    """
    r = rates.withColumn("country", strip_unicode("country")).withColumn(
        "country_code", strip_unicode("country_code")
    )
    p = profiles_for_join(profiles)
    j = r.join(p, r["country"].eqNullSafe(p["__country_key"]), "left").drop("__country_key")
    v = vaccinations.select("country_code", "date", *VACCINATION_MEASURES)
    j = j.join(v, ["country_code", "date"], "left")
    c = centroids.select(F.col("iso_a3").alias("__iso"), "country_long", "country_lat")
    j = j.join(c, j["country_code"] == c["__iso"], "left").drop("__iso")
    return j.withColumnRenamed("updated_at", "rates_updated_at")


def build(rates, profiles, vaccinations, centroids, now=DEFAULT_NOW) -> DataFrame:
    """The global table: 39 columns, no fill and no deduplication."""
    j = enrich(rates, profiles, vaccinations, centroids)
    return j.withColumn("updated_at", F.lit(now).cast("timestamp_ntz")).select(*GLOBAL_COLUMNS)


def refreshed_rows(rates, profiles, vaccinations, centroids, now=DEFAULT_NOW) -> DataFrame:
    """Rows for the stored table: built, filled (0 for the 14 numeric
    columns, '' for the 23 text ones; date and updated_at untouched) and
    reduced to one row per (country_code, date, indicator).

    The surviving row has the latest rates ``updated_at``, then the smallest
    values of the remaining columns in column order (text by code point).
    """
    j = enrich(rates, profiles, vaccinations, centroids)
    j = j.withColumn("updated_at", F.lit(now).cast("timestamp_ntz"))
    fills = {c: 0 for c in GLOBAL_NUMERIC_FILL}
    fills.update({c: "" for c in GLOBAL_TEXT_FILL})
    j = fill_nulls(j, fills)
    rest = [c for c in GLOBAL_COLUMNS if c not in GLOBAL_KEY]
    order = [F.col("rates_updated_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return keep_first(j, GLOBAL_KEY, order).select(*GLOBAL_COLUMNS)


def update(stored: DataFrame, rates, profiles, vaccinations, centroids, now=DEFAULT_NOW) -> DataFrame:
    """Upsert the refreshed rows into ``stored`` on (country_code, date,
    indicator): equal keys are replaced, new keys added, nothing deleted."""
    fresh = refreshed_rows(rates, profiles, vaccinations, centroids, now)
    return upsert(stored.select(*GLOBAL_COLUMNS), fresh, GLOBAL_KEY, null_safe=False)


def publish_view(spark: SparkSession, table_path: str, view: str = DEFAULT_VIEW) -> DataFrame:
    """Create or replace the (lower-case) view over a completed table version.

    The view is repointed only after the new version is fully written, so a
    reader sees either the old rows or the new ones.  It lives in the catalog,
    so every session reads it; with a metastore it outlives the application.
    """
    name = view.lower()
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{table_path}`")
    return spark.table(name)
