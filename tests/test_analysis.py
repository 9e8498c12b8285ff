"""Analyses against plain versions over the odd tables."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from indicast import jobs
from indicast.plans import analysis


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def day(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d").date() if len(text or "") == 10 else None
    except ValueError:
        return None


def test_fatality_by_coverage_equals_a_plain_version(spark, odd, sf001):
    for folder in (odd, sf001):
        iso3 = {c["iso2"]: c["iso3"] for c in table(folder, "code_map")}
        figures = defaultdict(dict)
        for v in table(folder, "vaccination_rows"):
            n, on = v["cumulative_persons_fully_vaccinated"], day(v["date"])
            if n is not None and on and v["location_key"] in iso3:
                of = figures[iso3[v["location_key"]]]
                of[on] = max(of.get(on, n), n)
        latest = {(r["country_code"], r["date"], r["indicator"]): r for r in jobs.latest_rates_by_key(spark, folder).collect()}
        want = defaultdict(lambda: [0, 0.0, 0.0])
        for (code, date, indicator), cases in latest.items():
            deaths = latest.get((code, date, "deaths"))
            if indicator != "cases" or code not in figures or not deaths or not (cases["population"] or 0) > 0:
                continue
            if cases["weekly_count"] is None or deaths["weekly_count"] is None:
                continue
            before = [on for on in figures[code] if on <= date]
            share = 10 * (figures[code][max(before)] if before else 0) // cases["population"] * 10
            want[share] = [a + b for a, b in zip(want[share], (1, cases["weekly_count"], deaths["weekly_count"]))]
        found = {r[0]: list(r[1:4]) for r in jobs.fatality_by_vaccination_coverage(spark, folder).collect()}
        assert found == want and len(found) > 3


def test_a_week_takes_the_latest_figure_up_to_its_day(spark):
    # made-up counts and figures
    d = lambda n: dt.date(2021, 1, n)
    week = lambda code, on, indicator, n, people=100: (code, on, indicator, n, people)
    latest = [week("A", d(8), "cases", 10.0), week("A", d(8), "deaths", 1.0), week("A", d(1), "cases", 5.0), week("A", d(1), "deaths", 0.0),
              week("A", d(15), "cases", 7.0), week("B", d(8), "cases", 10.0), week("B", d(8), "deaths", 1.0),
              week("A", d(22), "cases", 0.0), week("A", d(22), "deaths", 2.0), week("A", d(29), "cases", 4.0, 0), week("A", d(29), "deaths", 2.0)]
    vaccinated = spark.createDataFrame([("A", d(2), 20), ("A", d(8), 30), ("A", d(9), 130)], "country_code string, date date, vaccinated long")
    rows = spark.createDataFrame(latest, "country_code string, date date, indicator string, weekly_count double, population long")
    found = {tuple(r) for r in analysis.fatality_by_coverage(rows, vaccinated).collect()}
    assert found == {(0, 1, 5.0, 0.0, 0.0), (30, 1, 10.0, 1.0, 10.0), (130, 1, 0.0, 2.0, None)}


def test_correlations_equal_a_plain_version(spark, odd):
    attributes = jobs.country_attributes_numeric(spark, odd).collect()
    last = {}
    for r in jobs.latest_rates_by_key(spark, odd).orderBy("date").collect():
        if r["country_code"] and r["cumulative_count"] is not None and (r["population"] or 0) > 0:
            last[r["country_code"], r["indicator"]] = r
    found = {(r["attribute"], r["indicator"]): (r["pairs"], r["correlation"]) for r in jobs.attribute_correlations(spark, odd).collect()}
    assert len(found) == 32
    for (name, indicator), (pairs, correlation) in found.items():
        xy = [(a[name], r["cumulative_count"] * 100_000 / r["population"]) for (_, i), r in last.items() if i == indicator
              for a in attributes if r["country"] and a["country"] == r["country"].strip() and a[name] is not None]
        assert pairs == len(xy) and correlation == pytest.approx(np.corrcoef(np.array(xy).T)[0, 1])


def test_correlation_needs_variation(spark):
    attributes = spark.createDataFrame([("A", 1.0, 5), ("B", 1.0, 7), ("B", None, 7)], "country string, flat double, area int")
    row = lambda code, n: (code, code + " ", "cases", dt.date(2021, 1, 1), n, 100)
    latest = spark.createDataFrame([row("A", 1.0), row("B", 3.0), row("", 3.0)],
                                   "country_code string, country string, indicator string, date date, cumulative_count double, population long")
    found = {tuple(r) for r in analysis.attribute_correlations(attributes, latest).collect()}
    assert {(a, i, n, c and round(c, 9)) for a, i, n, c in found} == {
        ("flat", "cases", 2, None), ("area", "cases", 3, 1.0), ("flat", "deaths", 0, None), ("area", "deaths", 0, None)}


def test_weekly_vaccination_rates(spark):
    on = dt.date(2021, 1, 8)
    totals = spark.createDataFrame([("A", on, 5, -1, 0, 7), ("B", on, 5, 1, 1, 7), ("C", on, 5, 1, 1, 7)],
                                   "country_code string, date date, " + ", ".join(f"{m} long" for m in analysis.NEW_MEASURES) + ", days_reported long")
    rates = spark.createDataFrame([("A", on, 1000), ("A", on, 500), ("A", on, None), ("B", on, 0)], "country_code string, date date, population long")
    found = {tuple(r) for r in analysis.weekly_rates_per_100k(totals, rates).collect()}
    assert found == {("A", on, 1000, 500.0, -100.0, 0.0), ("B", on, 0, None, None, None), ("C", on, None, None, None, None)}
