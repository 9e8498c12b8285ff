"""Vaccination roll-ups on small hand-made rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from indicast.plans import vaccinations as V
from indicast.schemas import VACCINATION_MEASURES

D29, D28 = "2020-07-29", "2020-07-28"


def rows(spark, data):
    full = [(d, k, n, 1, None, None, None, None) for d, k, n in data]
    schema = "date string, location_key string, " + ", ".join(f"{m} long" for m in VACCINATION_MEASURES)
    return spark.createDataFrame(full, schema)


def codes(spark):
    return spark.createDataFrame([("AA", "AAA"), ("BB", "BBB"), ("CC", "CCC"), ("NA", " NAM ")], "iso2 string, iso3 string")


# Made-up vaccination rows for the test, with invalid dates and unknown prefixes.
GOLDEN = [
    (D29, "AA", 10), (D29, "AA_X", 4), (D29, "AA_X_1", 1), (D29, "BB", None), (D29, "ZZ", 7),
    (D28, "AA", 99), (None, "AA", 5), ("", "AA", 5), ("2021/03/15", "AA", 5), ("2022-02-30", "AA", 5),
    (D29, "NA", 3), (D29, None, 2),
]


def test_prepare_golden(spark):
    out = {(r.date.isoformat(), r.country_code): r for r in V.prepare(rows(spark, GOLDEN), codes(spark)).collect()}
    assert out[(D28, "AAA")].new_persons_vaccinated == 99
    assert out[(D29, "AAA")].new_persons_vaccinated == 15
    assert out[(D29, "BBB")].new_persons_vaccinated == 0
    assert out[(D29, "NAM")].new_persons_vaccinated == 3
    assert out[(D29, "AAA")].cumulative_persons_vaccinated == 3
    not_found = [r for r in V.prepare(rows(spark, GOLDEN), codes(spark)).collect() if r.country_code == "not found"]
    assert sorted(r.new_persons_vaccinated for r in not_found) == [2, 7]


def test_national_only(spark):
    out = {(r.date.isoformat(), r.country_code): r.new_persons_vaccinated
           for r in V.national(rows(spark, GOLDEN), codes(spark)).collect()}
    assert out[(D29, "AAA")] == 10 and (D29, "not found") in out


def test_level_overcount(spark):
    out = V.level_overcount(rows(spark, GOLDEN)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.date, r.prefix, r.levels, r.national, r.all_levels) == (dt.date(2020, 7, 29), "AA", 3, 10, 15)


def test_weekly_totals_window(spark):
    weeks = spark.createDataFrame([("AAA", dt.date(2020, 7, 29)), ("BBB", dt.date(2020, 7, 29)), ("QQQ", dt.date(2020, 7, 29))],
                                  "country_code string, date date")
    prepared = V.prepare(rows(spark, GOLDEN + [("2020-07-22", "AA", 1000), ("2020-07-23", "AA", 1)]), codes(spark))
    out = {r.country_code: r for r in V.weekly_totals(weeks, prepared).collect()}
    assert (out["AAA"].new_persons_vaccinated, out["AAA"].days_reported) == (99 + 15 + 1, 3)
    assert (out["QQQ"].new_persons_vaccinated, out["QQQ"].days_reported) == (0, 0)


def test_quality_counts(spark):
    data = [
        (D28, "AA_X", 5, 100), (D28, "AA_X", 5, 100), (D29, "AA_X", -1, 90), (D29, "AA_X", 2, 95),
        ("bad", "AA_X", 1, 1), (None, None, 1, 1),
    ]
    schema = "date string, location_key string, " + ", ".join(f"{m} long" for m in VACCINATION_MEASURES)
    df = spark.createDataFrame([(d, k, n, c, None, None, None, None) for d, k, n, c in data], schema)
    out = {r.prefix: r for r in V.quality(df).collect()}
    aa = out["AA"]
    assert (aa.rows, aa.bad_dates, aa.exact_repeats, aa.conflicting_keys, aa.negative_new, aa.cumulative_drops) == (5, 1, 1, 1, 1, 1)
    assert out[None].rows == 1 and out[None].bad_dates == 1


def test_distinct_locations_are_exact(spark, sf001):
    from indicast import jobs

    v = jobs.vaccination_rows(spark, sf001)
    counted = {r.prefix: r.distinct_locations for r in V.distinct_locations(v).collect()}
    exact = {r.prefix: r.n for r in v.groupBy(F.substring_index("location_key", "_", 1).alias("prefix"))
             .agg(F.countDistinct("location_key").alias("n")).collect()}
    assert counted == exact
