"""The global table: join semantics, the daily fill and keyed upsert."""

import datetime as dt

from pyspark.sql import functions as F

from indicast import jobs
from indicast.plans import global_table, reports
from indicast.plans.countries import centroids
from indicast.schemas import GLOBAL_COLUMNS, PROFILE_COLUMNS, RATES_SCHEMA, SHAPES_SCHEMA, VACCINATION_MEASURES
from indicast.sinks.store import SnapshotStore

NOW = dt.datetime(2024, 1, 1)
D = dt.date(2020, 7, 29)


# Made-up rates, attribute, vaccination and shape rows for the test.
def rates_rows(spark):
    base = ("EUROPE", 1000, "cases", "2020-30", "src", None)
    data = [
        (" Alpha", "AAA ") + base + (20, 30, 1.0, D, NOW),
        ("Beta", "BBB") + base + (5, 50, 1.0, D, NOW),
        ("EU/EEA (total)", None) + base + (25, 85, None, D, NOW),
        (None, "CCC") + base + (1, 1, None, D, NOW),
    ]
    return spark.createDataFrame(data, RATES_SCHEMA)


def profiles(spark):
    def row(name, region, gdp):
        values = {c: None for c in PROFILE_COLUMNS}
        values.update(country=name, region=region, gdp_per_capita=gdp, population=1, area_sq_mi=2, climate="1,5")
        return tuple(values[c] for c in PROFILE_COLUMNS)

    schema = ", ".join(
        f"{c} {'long' if c in ('population', 'area_sq_mi') else 'double' if c == 'gdp_per_capita' else 'string'}"
        for c in PROFILE_COLUMNS
    )
    data = [row("Alpha ", "NORTH  ", 700.0), row("Beta\t", "SOUTH  ", 3.0), row("Beta", "SOUTH  ", 4.0)]
    return spark.createDataFrame(data, schema)


def vacc(spark):
    schema = "date date, country_code string, " + ", ".join(f"{m} long" for m in VACCINATION_MEASURES)
    return spark.createDataFrame([(D, "AAA", 15, 1, 1, 1, 1, 1), (D, "not found", 7, 0, 0, 0, 0, 0)], schema)


def shapes(spark):
    sq = [[{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 2.0}, {"x": 0.0, "y": 0.0}]]
    return centroids(spark.createDataFrame([("AAA", "A", [sq])], SHAPES_SCHEMA))


def test_build_joins(spark):
    g = global_table.build(rates_rows(spark), profiles(spark), vacc(spark), shapes(spark), NOW)
    assert g.columns == GLOBAL_COLUMNS
    rows = g.collect()
    assert len(rows) == 5
    alpha = [r for r in rows if r.country == "Alpha"][0]
    assert (alpha.country_code, alpha.region, alpha.new_persons_vaccinated, alpha.country_long) == ("AAA", "NORTH  ", 15, 1.0)
    assert sum(1 for r in rows if r.country == "Beta") == 2
    null_country = [r for r in rows if r.country is None][0]
    assert null_country.region is None and null_country.country_lat is None


def test_update_fills_dedups_and_never_deletes(spark):
    args = (rates_rows(spark), profiles(spark), vacc(spark), shapes(spark))
    empty = spark.createDataFrame([], global_table.build(*args, NOW).schema)
    first = global_table.update(empty, *args, now=NOW)
    assert first.count() == 4
    beta = first.where(F.col("country") == "Beta").first()
    assert beta.gpd_per_capita == 3.0 and beta.country_long == 0.0 and beta.literacy_percentage == ""
    stored = first.union(first.where(F.col("country") == "Alpha").withColumn("date", F.lit(dt.date(2019, 1, 1))))
    again = global_table.update(stored, *args, now=NOW)
    assert again.count() == 5
    dups = reports.duplicates(global_table.build(*args, NOW)).collect()
    assert [(r.country_code, r["count"]) for r in dups] == [("BBB", 2)]


def test_fill_profile_counts_nulls_empties_and_zeros(spark):
    built = global_table.build(rates_rows(spark), profiles(spark), vacc(spark), shapes(spark), NOW)
    found = {r.column_name: (r.nulls, r.empties, r.zeros) for r in reports.fill_profile(
        built.withColumn("continent", F.when(F.col("country") == "Alpha", "").otherwise(F.col("continent")))
        .withColumn("weekly_count", F.when(F.col("country") == "Beta", 0).otherwise(F.col("weekly_count")))).collect()}
    assert list(found) == GLOBAL_COLUMNS
    assert found["country"] == (1, 0, 0) and found["note"] == (5, 0, 0)
    assert found["continent"] == (0, 1, 0) and found["weekly_count"] == (0, 0, 2)
    assert found["new_persons_vaccinated"] == (4, 0, 0)


def test_view_is_repointed_for_every_session(spark, tmp_path):
    for n in (2, 3):
        spark.range(n).write.parquet(f"{tmp_path}/{n}")
        global_table.publish_view(spark, f"{tmp_path}/{n}", "Test_Global_View")
        assert spark.newSession().table("test_global_view").count() == n
    spark.sql("DROP VIEW test_global_view")


def test_second_load_replaces_the_stored_tables(spark, sf0001, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for load, table in ((jobs.ingest_rates_full, jobs.RATES_TABLE), (jobs.build_global_table, jobs.GLOBAL_TABLE)):
        first = load(spark, sf0001, store=store).count()
        assert load(spark, sf0001, store=store).count() == first == store.read(table).count()
        assert store.versions(table) == [1, 2]
