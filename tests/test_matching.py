"""Name proposals and record repairs on made-up names, codes and records."""

from pyspark.sql import functions as F

from indicast import jobs
from indicast.plans import matching
from indicast.plans.feed_audit import quarantine_reasons
from indicast.schemas import FEED_COLUMNS, FEED_RECORD_SCHEMA


def test_names_are_matched_by_runs_of_words(spark):
    names = ["VELLAND", "Republic of Velland", "Vellandia", "Great Velland  Isles", "Isles Velland", "the North Sea", "",
             "Doron and Torea", "Élan", "Elan"]
    profiles = [" Velland ", "Velland\t", "Velland Isles", "Great Velland", "north sea", "North", "Doron", "Torea", "élan", "", None, "Far Away Over There"]
    given = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "country string, rows long")
    found = {r["country"]: (r["rows"], r["candidates"], r["profile_country"])
             for r in matching.match_names(given, spark.createDataFrame([(p,) for p in profiles], "country string")).collect()}
    assert found == {
        "VELLAND": (0, 1, "Velland"), "Republic of Velland": (1, 1, "Velland"), "Vellandia": (2, 0, None),
        "Great Velland  Isles": (3, 3, None), "Isles Velland": (4, 1, "Velland"), "the North Sea": (5, 2, "north sea"),
        "": (6, 0, None), "Doron and Torea": (7, 2, None), "Élan": (8, 1, "élan"), "Elan": (9, 0, None)}
    nothing = matching.match_names(given, spark.createDataFrame([], "country string")).select("candidates", "profile_country").distinct()
    assert nothing.collect() == [(0, None)]


def test_records_with_one_clear_reading_are_repaired(spark):
    record = lambda pos, country, code, indicator, week: (1, pos, country, code, "", 5, indicator, week, "s", None, -1.5, None, 0.5)
    rows = [record(0, "Doron", "DOR", "cases", "2021-09"), record(1, " Doron ", None, "Cases ", "2021-W09"), record(2, "Doron", "dor", "cases", "2021-09"),
            record(3, "Torea", "TOR", "deaths", "2021-09"), record(4, "Torea", "TRA", "deaths", "2021-09"), record(5, "Torea", "", "deaths", "2021-09"),
            record(6, "EU/EEA (total) ", None, "cases", "2021-09"), record(7, None, None, "cases", None), record(8, "doron", " ", "DEATHS", "2021-9")]
    records = spark.createDataFrame(rows, FEED_RECORD_SCHEMA)
    codes = matching.country_codes(records)
    repaired = matching.repair_records(records, codes)
    found = {r["record_pos"]: (r["country"], r["country_code"], r["indicator"], r["year_week"], r["repaired"]) for r in repaired.collect()}
    assert found == {1: ("Doron", "DOR", "cases", "2021-09", True), 2: ("Doron", "DOR", "cases", "2021-09", True),
                     5: ("Torea", "", "deaths", "2021-09", False), 6: ("EU/EEA (total)", None, "cases", "2021-09", True),
                     7: (None, None, "cases", None, False), 8: ("doron", "", "deaths", "2021-9", False)}
    again = matching.repair_records(repaired.where("NOT repaired").select("delivery_id", "record_pos", *FEED_COLUMNS), codes)
    assert again.exceptAll(repaired.where("NOT repaired")).count() == 0
    assert matching.repair_records(repaired.where("repaired"), codes).count() == 0


def test_repairs_cover_the_quarantine(spark, odd):
    records = jobs.records(spark, odd)
    wrong = quarantine_reasons(records).where(F.col("reason").isin("bad_year_week", "bad_indicator", "bad_code"))
    assert jobs.repair_feed_records(spark, odd).count() == wrong.select("delivery_id", "record_pos").distinct().count()
