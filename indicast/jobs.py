"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result.

Jobs that store tables write versioned snapshots below a fresh run folder
inside the cluster's shared folder (``spark.checkpoint.dir``), then read the
committed snapshot back.  Every job reads whole tables; nothing is sampled
or capped.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicast.plans import analysis, countries, feed_audit, global_table, history, matching, panel, rates, reports, vaccinations
from indicast.schemas import GLOBAL_SCHEMA, PROFILE_TYPES, RATES_SCHEMA
from indicast.session import run_dir
from indicast.sinks.jdbc import replace_jdbc_table
from indicast.sinks.progress import Progress, write_progress
from indicast.sinks.reconcile import reconcile, write_verified
from indicast.sinks.store import SnapshotStore
from indicast.sinks.typed_table import store_typed
from indicast.sources.jdbc import read_jdbc
from indicast.sources.tables import read_table
from indicast.sources.zipped_csv import read_zipped_csv

RATES_TABLE = "covid_19_rates"
COUNTRIES_TABLE = "countries_of_the_world"
GLOBAL_TABLE = "cumulative_number_for_14_days_of_covid_19_cases_per_100000"
DEFAULT_AS_OF = _dt.datetime(2022, 1, 1, 0, 0, 0)


# ---------------------------------------------------------------- inputs
def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_deliveries")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_records")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_profiles")


def code_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_map")


def shapes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_shapes")


def vaccination_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vaccination_rows")


def _store(spark: SparkSession, label: str) -> SnapshotStore:
    return SnapshotStore(spark, run_dir(spark, label))


def _write_checked(store: SnapshotStore, table: str, df: DataFrame) -> str:
    """Write a new version of ``table`` and verify the read-back; return its folder."""
    return write_verified(lambda rows: store.write(table, rows), df)


# ---------------------------------------------------------------- rates table
def current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rates table after every delivery, in arrival order."""
    return rates.replay(deliveries(spark, folder), records(spark, folder))


def load_full_into(store: SnapshotStore, d: DataFrame, r: DataFrame, delivery_id=None, now=None,
                   table: str = RATES_TABLE) -> DataFrame:
    """Full load: quarantine malformed weeks, replace the table, verify it.

    The load is recorded beside the table, so that a refresh stream that goes on
    from it leaves out what was delivered before."""
    chosen = rates._pick_delivery(d, "full", delivery_id)
    if loaded := chosen.first():
        order = (now or loaded["delivered_at"], loaded["delivery_id"])
        write_progress(store, table, Progress(order, order))
    chosen = chosen.select("delivery_id")
    bad = rates.malformed_week_records(r.join(chosen, "delivery_id"))
    store.write(f"{table}_quarantine", bad.withColumn("reason", F.lit("bad_year_week")))
    loaded = rates.load_full(d, r, delivery_id, now)
    return store.spark.read.parquet(_write_checked(store, table, loaded))


def ingest_rates_full(spark: SparkSession, folder: str, delivery_id=None, now=None,
                      store: SnapshotStore | None = None) -> DataFrame:
    """Replace the rates table of ``store`` with the initial full delivery."""
    return load_full_into(store or _store(spark, "ingest_rates_full"), deliveries(spark, folder), records(spark, folder),
                          delivery_id, now)


def ingest_rates_daily(spark: SparkSession, folder: str, delivery_id=None, now=None,
                       store: SnapshotStore | None = None) -> DataFrame:
    """Upsert one daily delivery into the rates table of ``store``, as a new version.

    A store without that table first gets the full load."""
    store = store or _store(spark, "ingest_rates_daily")
    d, r = deliveries(spark, folder), records(spark, folder)
    target = store.read(RATES_TABLE) if store.exists(RATES_TABLE) else load_full_into(store, d, r)
    chosen = rates._pick_delivery(d, "daily", delivery_id).select("delivery_id")
    bad = rates.malformed_week_records(r.join(chosen, "delivery_id"))
    store.write(f"{RATES_TABLE}_quarantine", bad.withColumn("reason", F.lit("bad_year_week")))
    new_state = rates.apply_daily(target, d, r, delivery_id, now)
    path = store.write(RATES_TABLE, new_state)
    return spark.read.parquet(path)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return current_rates(spark, folder)


def rates_as_of(spark: SparkSession, folder: str, t=DEFAULT_AS_OF) -> DataFrame:
    return rates.replay(deliveries(spark, folder), records(spark, folder), as_of=t)


def refresh_rates_by_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return rates.replay(deliveries(spark, folder), records(spark, folder),
                        dedup_keys=("country_code", "date", "indicator"))


def refresh_rates_normalized_keys(spark: SparkSession, folder: str) -> DataFrame:
    return rates.replay(deliveries(spark, folder), records(spark, folder), normalize_full_keys=True)


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rates.change_counts(deliveries(spark, folder), records(spark, folder))


# ---------------------------------------------------------------- feed audits
def latest_rates_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return feed_audit.latest_by_key(deliveries(spark, folder), records(spark, folder))


def rate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return feed_audit.revisions(deliveries(spark, folder), records(spark, folder))


def cumulative_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return feed_audit.cumulative_mismatch(latest_rates_by_key(spark, folder))


def rate_14_day_check(spark: SparkSession, folder: str) -> DataFrame:
    return feed_audit.rate_14_day_check(latest_rates_by_key(spark, folder))


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return feed_audit.validate_deliveries(deliveries(spark, folder), records(spark, folder))


def quarantine_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected record with its reasons to a quarantine table."""
    store = _store(spark, "quarantine_feed_records")
    path = store.write("feed_quarantine", feed_audit.quarantine_reasons(records(spark, folder)))
    return spark.read.parquet(path)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    loaded = rates.load_full(deliveries(spark, folder), records(spark, folder))
    return feed_audit.primary_key_violations(loaded)


def reconcile_written_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full load as the rates table and reconcile the read-back."""
    store = _store(spark, "reconcile_written_table")
    loaded = rates.load_full(deliveries(spark, folder), records(spark, folder))
    path = store.write(RATES_TABLE, loaded)
    return reconcile(loaded, spark.read.parquet(path))


def create_typed_rates_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the full load in the declared, length-limited table; rows that
    break a limit are written to a quarantine instead of being truncated."""
    store = _store(spark, "create_typed_rates_table")
    loaded = rates.load_full(deliveries(spark, folder), records(spark, folder))
    name = f"typed_rates_{uuid.uuid4().hex[:8]}"
    stored, rejected = store_typed(spark, loaded, name, f"{store.root}/{name}")
    store.write("typed_rates_rejects", rejected)
    return stored


def rates_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.rates_history(deliveries(spark, folder), records(spark, folder))


def nowcast_weekly_counts(spark: SparkSession, folder: str, final_after: int = 8) -> DataFrame:
    return history.nowcast(deliveries(spark, folder), records(spark, folder), final_after)


def forecast_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.forecast(latest_rates_by_key(spark, folder))


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return history.delivery_lag(deliveries(spark, folder), records(spark, folder))


def repair_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    r = records(spark, folder)
    return matching.repair_records(r, matching.country_codes(r))


# ---------------------------------------------------------------- vaccinations
def prepare_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.prepare(vaccination_rows(spark, folder), code_map(spark, folder))


def national_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.national(vaccination_rows(spark, folder), code_map(spark, folder))


def vaccination_quality(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.quality(vaccination_rows(spark, folder))


def vaccination_level_overcount(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.level_overcount(vaccination_rows(spark, folder))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.distinct_locations(vaccination_rows(spark, folder))


def unmapped_locations(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.unmapped_prefixes(vaccination_rows(spark, folder), code_map(spark, folder))


def weekly_vaccination_totals(spark: SparkSession, folder: str) -> DataFrame:
    weeks = (
        current_rates(spark, folder)
        .where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .select("country_code", "date")
        .distinct()
    )
    return vaccinations.weekly_totals(weeks, prepare_vaccinations(spark, folder))


def vaccination_coverage_latest(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinations.coverage_latest(
        vaccination_rows(spark, folder), code_map(spark, folder), current_rates(spark, folder)
    )


# ---------------------------------------------------------------- countries
def ingest_countries(spark: SparkSession, archives: str, store: SnapshotStore | None = None, pattern: str = "*.zip") -> DataFrame:
    """Replace the country table of ``store`` with the CSV packed in the zip
    archives below ``archives``, unchanged, and verify the read-back."""
    loaded = read_zipped_csv(spark, archives, PROFILE_TYPES, pattern=pattern)
    return spark.read.parquet(_write_checked(store or _store(spark, "ingest_countries"), COUNTRIES_TABLE, loaded))


def country_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return countries.centroids(shapes(spark, folder))


def country_attributes_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return countries.numeric_attributes(profiles(spark, folder))


# ---------------------------------------------------------------- global table
def _global_inputs(spark: SparkSession, folder: str):
    return (
        current_rates(spark, folder),
        profiles(spark, folder),
        prepare_vaccinations(spark, folder),
        country_centroids(spark, folder),
    )


def global_rows(spark: SparkSession, folder: str, now=global_table.DEFAULT_NOW) -> DataFrame:
    """The global table as built (not stored)."""
    return global_table.build(*_global_inputs(spark, folder), now=now)


def store_global_table(spark: SparkSession, folder: str, now=global_table.DEFAULT_NOW,
                       store: SnapshotStore | None = None) -> str:
    """Build the global table, write it as a new stored version, verify the
    read-back, and return the committed folder."""
    store = store or _store(spark, "build_global_table")
    return _write_checked(store, GLOBAL_TABLE, global_rows(spark, folder, now))


def build_global_table(spark: SparkSession, folder: str, now=global_table.DEFAULT_NOW,
                       store: SnapshotStore | None = None) -> DataFrame:
    """Build the global table, replace the one in ``store`` and verify the read-back."""
    return spark.read.parquet(store_global_table(spark, folder, now, store))


def update_global_table(spark: SparkSession, folder: str, now=global_table.DEFAULT_NOW,
                        store: SnapshotStore | None = None) -> DataFrame:
    """Refresh and upsert the global table into its stored version (empty
    when none exists), writing a new version; never deletes rows."""
    store = store or _store(spark, "update_global_table")
    empty = spark.createDataFrame([], GLOBAL_SCHEMA)
    stored = store.read_or(GLOBAL_TABLE, empty)
    new_state = global_table.update(stored, *_global_inputs(spark, folder), now=now)
    path = store.write(GLOBAL_TABLE, new_state)
    return spark.read.parquet(path)


def publish_global_view(spark: SparkSession, folder: str, view: str = global_table.DEFAULT_VIEW) -> DataFrame:
    """Store the built global table, then repoint the view at it."""
    return global_table.publish_view(spark, store_global_table(spark, folder), view)


def report_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicates(publish_global_view(spark, folder))


def report_highest_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.highest_count(publish_global_view(spark, folder))


def report_lowest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_counts(publish_global_view(spark, folder))


def report_top_counts_gdp(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_counts_gdp(publish_global_view(spark, folder))


def report_region_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_ratio(publish_global_view(spark, folder))


def fill_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fill_profile(global_rows(spark, folder))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_countries(current_rates(spark, folder), profiles(spark, folder))


def missing_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_shapes(current_rates(spark, folder), shapes(spark, folder))


def country_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return reports.join_fanout(current_rates(spark, folder), profiles(spark, folder))


def stale_countries(spark: SparkSession, folder: str, min_weeks: int = 2) -> DataFrame:
    return reports.stale_countries(current_rates(spark, folder), min_weeks)


def continent_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.continent_weekly_totals(current_rates(spark, folder))


def approx_weekly_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_count_quantiles(current_rates(spark, folder))


def match_country_names(spark: SparkSession, folder: str) -> DataFrame:
    unmatched = unmatched_countries(spark, folder).where("country IS NOT NULL")
    return matching.match_names(unmatched, profiles(spark, folder))


# ---------------------------------------------------------------- analyses
def vaccination_weekly_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.weekly_rates_per_100k(weekly_vaccination_totals(spark, folder), current_rates(spark, folder))


def fatality_by_vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    vaccinated = analysis.fully_vaccinated_by_day(vaccination_rows(spark, folder), code_map(spark, folder))
    return analysis.fatality_by_coverage(latest_rates_by_key(spark, folder), vaccinated)


def attribute_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.attribute_correlations(country_attributes_numeric(spark, folder), latest_rates_by_key(spark, folder))


# ---------------------------------------------------------------- tables for analysts
def country_vaccination_series(spark: SparkSession, folder: str) -> DataFrame:
    return panel.vaccination_series(vaccination_rows(spark, folder), code_map(spark, folder))


def country_week_panel(spark: SparkSession, folder: str, store: SnapshotStore | None = None) -> DataFrame:
    """Replace the panel of countries and weeks in ``store``."""
    rows = panel.country_weeks(latest_rates_by_key(spark, folder), country_vaccination_series(spark, folder))
    return spark.read.parquet(_write_checked(store or _store(spark, "country_week_panel"), "country_week_panel", rows))


def build_country_dimension(spark: SparkSession, folder: str, store: SnapshotStore | None = None) -> DataFrame:
    """Replace the table of countries in ``store``."""
    rows = panel.country_dimension(latest_rates_by_key(spark, folder), country_attributes_numeric(spark, folder),
                                   code_map(spark, folder), country_centroids(spark, folder))
    return spark.read.parquet(_write_checked(store or _store(spark, "country_dimension"), "countries", rows))


# ---------------------------------------------------------------- JDBC
def write_jdbc_rates(spark: SparkSession, folder: str, url: str | None = None,
                     table: str = RATES_TABLE) -> DataFrame:
    """Replace a database table with the full load and read it back.

    Without ``url`` an in-memory Derby database inside this JVM is used, so
    no server is needed (local mode only; on a cluster pass a real URL).
    """
    url = url or f"jdbc:derby:memory:indicast_{uuid.uuid4().hex[:8]};create=true"
    loaded = rates.load_full(deliveries(spark, folder), records(spark, folder))
    replace_jdbc_table(loaded, url, table)
    back = read_jdbc(spark, url, table)
    return conform_rates(back)


def conform_rates(df: DataFrame) -> DataFrame:
    """Cast a read-back rates table to the declared rates schema by name."""
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in RATES_SCHEMA.fields])

