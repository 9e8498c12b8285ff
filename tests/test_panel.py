"""Country series, panels and dimension against plain versions over the odd tables."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from indicast import jobs
from indicast.plans import panel
from indicast.schemas import VACCINATION_MEASURES
from indicast.sinks.reconcile import reconcile


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def day(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d").date() if len(text or "") == 10 else None
    except ValueError:
        return None


def plain_series(rows, iso3):
    used = [(r["location_key"], day(r["date"]), r) for r in rows if r["location_key"] is not None and day(r["date"])]
    days, found = defaultdict(set), {}
    for key, on, _ in used:
        days[key.split("_")[0]].add(on)
    for m in panel.TOTALS:
        values = defaultdict(dict)
        for key, on, r in used:
            if r[m] is not None:
                values[key][on] = max(values[key].get(on, r[m]), r[m])
        top = [k for k in values if not any("_".join(k.split("_")[:n]) in values for n in range(1, len(k.split("_"))))]
        for prefix, of in days.items():
            mine = [k for k in top if k.split("_")[0] == prefix]
            now, on = dict.fromkeys(mine, 0), min(of)
            while on <= max(of):
                now.update({k: values[k][on] for k in mine if on in values[k]})
                found.setdefault((prefix, on), [iso3.get(prefix, "not found")]).append(sum(now.values()) if mine else None)
                on += dt.timedelta(days=1)
    return found


def test_series_equals_a_plain_version(spark, odd):
    iso3 = {c["iso2"]: c["iso3"].strip() for c in table(odd, "code_map")}
    found = {(r[0], r[1]): list(r)[2:] for r in jobs.country_vaccination_series(spark, odd).collect()}
    assert found == plain_series(table(odd, "vaccination_rows"), iso3) and len(found) > 100


def test_only_the_topmost_reporting_locations_count(spark):
    # made-up locations and figures
    a, b = "cumulative_persons_vaccinated", "cumulative_persons_fully_vaccinated"
    rows = [("AA", "2021-01-01", {a: 5}), ("AA_1", "2021-01-02", {a: 50, b: 7}), ("AA_1_X", "2021-01-03", {b: 70}), ("AA_2_Y", "2021-01-03", {b: 1}),
            ("AA_1", "2021-01-04", {b: 6}), ("BB_1", "2021-01-01", {}), (None, "2021-01-01", {a: 9}), ("AA", "bad", {b: 9}), ("AA_1", "2021-01-04", {b: 6})]
    rows = [(on, key, *[v.get(m) for m in VACCINATION_MEASURES]) for key, on, v in rows]
    schema = "date string, location_key string, " + ", ".join(f"{m} long" for m in VACCINATION_MEASURES)
    codes = spark.createDataFrame([("AA", "AAA")], "iso2 string, iso3 string")
    found = {(r[0], r[1].day): tuple(r)[2:] for r in panel.vaccination_series(spark.createDataFrame(rows, schema), codes).collect()}
    assert found == {("AA", 1): ("AAA", 5, 0, None), ("AA", 2): ("AAA", 5, 7, None), ("AA", 3): ("AAA", 5, 8, None),
                     ("AA", 4): ("AAA", 5, 7, None), ("BB", 1): ("not found", None, None, None)}


def test_panel_equals_a_plain_version(spark, odd):
    latest = [r for r in jobs.latest_rates_by_key(spark, odd).collect() if r["country_code"] and r["indicator"] in ("cases", "deaths")]
    series = defaultdict(lambda: defaultdict(dict))
    for r in jobs.country_vaccination_series(spark, odd).collect():
        series[r["country_code"]][r["prefix"]][r["date"]] = r["cumulative_persons_fully_vaccinated"]
    dates, of = sorted({r["date"] for r in latest}), defaultdict(dict)
    for r in latest:
        of[r["country_code"]].setdefault(r["date"], {})[r["indicator"]] = r
    want = {}
    for code, weeks in of.items():
        known = {"cases": None, "deaths": None, "population": None}
        for d in dates:
            if not min(weeks) <= d <= max(weeks):
                continue
            week = weeks.get(d, {})
            for i, r in week.items():
                known[i] = known[i] if r["cumulative_count"] is None else r["cumulative_count"]
            people = [r["population"] for r in week.values() if r["population"] is not None]
            known["population"] = max(people) if people else known["population"]
            last = [[v for on, v in sorted(p.items()) if on <= d and v is not None][-1:] for p in series[code].values()]
            done = sum(v[0] for v in last if v) if any(last) else None
            count = lambda i: week[i]["weekly_count"] if i in week else None
            want[code, d] = (known["population"], count("cases"), count("deaths"), known["cases"], known["deaths"], done,
                             100 * done / known["population"] if done is not None and known["population"] else None)
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.country_week_panel(spark, odd).collect()} == want


def test_one_row_per_country(spark):
    # made-up countries
    d = lambda n: dt.date(2021, 1, n)
    latest = spark.createDataFrame([("AAA", "Doron", d(1)), ("AAA", "DORON ", d(8)), ("AAA", "Dor", d(8)), ("BBB", "Torea", d(1)), ("BBB", "Velland", d(2)),
                                    ("CCC", None, d(1)), ("aaa", "Doron", d(9)), ("EEE", "Republic of Elan", d(1))], "country_code string, country string, date date")
    attributes = spark.createDataFrame([("Doron", "N", 5), ("Doron", "N", 6), ("Torea", "S", 1), ("Velland", "S", 2), ("Elan", "W", None)],
                                       "country string, region string, population long")
    codes = spark.createDataFrame([("AB", "AAA"), ("AA", "AAA"), ("DD", "DDD"), ("xx", "x1")], "iso2 string, iso3 string")
    centroids = spark.createDataFrame([("AAA", 1.0, 2.0), ("BBB", 1.0, 1.0), ("BBB", 3.0, 3.0), ("-99", 0.0, 0.0), ("FFF", 5.0, None)],
                                      "iso_a3 string, country_long double, country_lat double")
    found = {tuple(r) for r in panel.country_dimension(latest, attributes, codes, centroids).collect()}
    assert found == {
        ("AAA", "AA", "DORON", 3, "Doron", "N", None, 1.0, 2.0), ("BBB", None, "Velland", 2, None, None, None, None, None),
        ("CCC", None, None, 0, None, None, None, None, None), ("DDD", "DD", None, 0, None, None, None, None, None),
        ("EEE", None, "Republic of Elan", 1, "Elan", "W", None, None, None), ("FFF", None, None, 0, None, None, None, 5.0, None)}


def test_reconcile_counts_multisets(spark):
    rows = lambda *values: spark.createDataFrame([(v, None) for v in values], "a int, b string")
    assert reconcile(rows(1, 1, 2, None), rows(1, 2, 2, 3, None)).collect() == [(4, 5, 1, 2)]
    assert reconcile(rows(), rows()).collect() == [(0, 0, 0, 0)]
