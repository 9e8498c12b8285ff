"""Validity intervals against replays of every moment; estimates against plain versions."""

import datetime as dt
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from indicast import jobs
from indicast.plans import history, rates
from indicast.schemas import FEED_RECORD_SCHEMA, RATES_COLUMNS


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def assert_every_moment(spark, deliveries, records, **options):
    found = history.rates_history(deliveries, records, **options).cache()
    columns = [c for c in RATES_COLUMNS if c != "updated_at"]
    moments = sorted(r[0] for r in deliveries.select("delivered_at").distinct().collect())
    for t in moments:
        then = F.lit(t).cast("timestamp_ntz")
        got = found.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))).select(columns)
        want = rates.replay(deliveries, records, as_of=t, **options).select(columns)
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    key = ["country_code", "date", "indicator"]
    spans = defaultdict(list)
    for r in found.collect():
        spans[tuple(r[k] for k in key)].append((r["valid_from"], r["valid_to"], tuple(r)[5:]))
    for runs in spans.values():
        runs.sort(key=lambda r: r[0])
        for (_, end, value), (start, _, later) in zip(runs, runs[1:]):
            assert end is not None and end <= start and (end < start or value != later)     # no run could be longer
    return found


def test_every_moment_can_be_read_back(spark, odd):
    assert_every_moment(spark, jobs.deliveries(spark, odd), jobs.records(spark, odd)).unpersist()


def test_values_that_return_and_full_loads_in_between(spark):
    # made up: (delivery, kind, day, records of (code, count))
    feed = [(1, "daily", 1, [("A", 1), ("B", 5)]), (2, "full", 2, [("A", 1)]), (3, "daily", 3, [("A", 2), ("B", 5)]),
            (4, "daily", 4, [("A", 1)]), (5, "daily", 5, [("A", 1)]), (7, "full", 6, [("C", 1)]), (6, "daily", 6, [("D", 1)]),
            (8, "daily", 6, [("C", 2)]), (9, "daily", 7, [("A", 1)])]
    deliveries = spark.createDataFrame([(d, k, dt.datetime(2021, 1, day)) for d, k, day, _ in feed],
                                       "delivery_id long, kind string, delivered_at timestamp_ntz")
    rows = [(d, i, c, c, "", 1, "cases", "2021-01", "", None, float(n), float(n), 0.0) for d, _, _, rs in feed for i, (c, n) in enumerate(rs)]
    found = assert_every_moment(spark, deliveries, spark.createDataFrame(rows, FEED_RECORD_SCHEMA))
    spans = {(r["country_code"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["weekly_count"]) for r in found.collect()}
    assert spans == {("A", 1, 3, 1), ("A", 3, 4, 2), ("A", 4, 6, 1), ("A", 7, None, 1), ("B", 1, 2, 5), ("B", 3, 6, 5), ("C", 6, None, 2)}


def week_day(label):
    return dt.date(int(label[:4]), 1, 1) + dt.timedelta(days=7 * int(label[5:])) if re.fullmatch(r"\d{4}-\d{2}", label or "") else None


@pytest.mark.parametrize("final_after", [8, 2])
def test_nowcast_equals_a_plain_version(spark, sf001, odd, final_after):
    for folder in (sf001, odd):
        arrival = {d["delivery_id"]: (d["delivered_at"], d["delivery_id"]) for d in table(folder, "feed_deliveries")}
        reports = {}
        for r in sorted(table(folder, "rate_records"), key=lambda r: -r["record_pos"]):
            if r["weekly_count"] is not None and r["country_code"] and week_day(r["year_week"]):
                reports[r["country_code"], r["year_week"], r["indicator"], r["delivery_id"]] = r["weekly_count"]
        keys = defaultdict(list)
        for (*key, d), count in reports.items():
            keys[tuple(key)].append((arrival[d], (arrival[d][0].date() - week_day(key[1])).days // 7, count))
        sums = defaultdict(lambda: [0.0, 0.0])
        for key, of_key in keys.items():
            of_key.sort()
            final = [n for _, delay, n in of_key if delay >= final_after]
            for delay, n in {delay: n for _, delay, n in of_key if delay < final_after}.items():
                if final:
                    sums[key[2], delay][0] += final[-1]
                    sums[key[2], delay][1] += n
        want = {}
        for key, of_key in keys.items():
            _, delay, n = of_key[-1]
            if delay < final_after:
                top, bottom = sums.get((key[2], delay), (0, 0))
                want[key] = (delay, n, pytest.approx(top / bottom) if bottom else None, pytest.approx(n * top / bottom) if bottom else None)
        found = jobs.nowcast_weekly_counts(spark, folder, final_after).collect()
        assert len(found) == len(want) > 0
        assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want


def test_delivery_lag(spark):
    deliveries = spark.createDataFrame([(i, dt.datetime(2021, 1, 14, 23, 59)) for i in range(5)], "delivery_id long, delivered_at timestamp_ntz")
    records = spark.createDataFrame([(0, "2021-01"), (0, "2020-50"), (1, "2021-02"), (2, "2021-W01"), (3, None), (0, "2021-01")],
                                    "delivery_id long, year_week string")
    found = {r["delivery_id"]: (r["newest_date"], r["weeks_behind"]) for r in history.delivery_lag(deliveries, records).collect()}
    assert found == {0: (dt.date(2021, 1, 8), 0), 1: (dt.date(2021, 1, 15), -1), 2: (None, None), 3: (None, None), 4: (None, None)}


def plain_forecasts(rows):
    """``(code, indicator, date): (count, previous count, forecast)``, week after week."""
    series, past, want = defaultdict(list), defaultdict(lambda: np.zeros(len(history.SCALES) * len(history.BLENDS))), {}
    dates = sorted({r["date"] for r in rows})
    for date in [*dates, dates[-1] + dt.timedelta(days=7)]:
        errors = defaultdict(float)
        now = {(r["country_code"], r["indicator"]): r["weekly_count"] for r in rows if r["date"] == date} if date in dates else dict.fromkeys(series)
        for key, count in now.items():
            if series[key]:
                (when, previous), (earlier, before) = series[key][-1], series[key][-2] if len(series[key]) > 1 else (dt.date.min, 0)
                before = before if (when - earlier).days <= 14 else previous
                simple = np.array([max(0, s * ((1 - b) * previous + b * before)) for s in history.SCALES for b in history.BLENDS])
                weights = np.exp(-history.SHARPNESS * (past[key[1]] / max(past[key[1]].min(), 1e-9) - 1))
                want[(*key, date)] = count, previous, pytest.approx(simple @ weights / weights.sum())
                errors[key[1]] += abs(simple - count) if count is not None else 0
        for indicator, error in errors.items():
            past[indicator] = past[indicator] + error
        for key, count in now.items():
            series[key].append((date, count))
    return want


def test_forecasts_equal_a_plain_version_and_beat_the_previous_count(spark, sf0001, odd):
    for folder in (sf0001, odd):
        latest = [r for r in jobs.latest_rates_by_key(spark, folder).select("country_code", "indicator", "date", "weekly_count").collect()
                  if r["weekly_count"] is not None and r["country_code"] and r["indicator"] in ("cases", "deaths")]
        found = jobs.forecast_weekly_counts(spark, folder).collect()
        want = plain_forecasts(latest)
        assert len(found) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == want
        for indicator in ("cases", "deaths"):
            known = [r for r in found if r["indicator"] == indicator and r["weekly_count"] is not None]
            off = lambda column: sum(abs(r[column] - r["weekly_count"]) for r in known)
            assert off("forecast") < off("previous_count")


def test_later_counts_change_no_forecast(spark):
    # made-up counts
    rows = [(c, "cases", dt.date(2021, 1, 1) + dt.timedelta(days=7 * w), float((w * 7 + len(c) * 3) % 11 - 1)) for c in ("A", "BB") for w in range(9)]
    rows += [("", "cases", dt.date(2021, 1, 1), 9.0), (None, "cases", dt.date(2022, 1, 1), 9.0), ("A", "tests", dt.date(2022, 1, 1), 9.0)]
    columns = "country_code string, indicator string, date date, weekly_count double"
    last = dt.date(2021, 2, 12)
    changed = [(*r[:3], r[3] * 1000) if r[2] >= last else r for r in rows]
    first, second = ({tuple(r)[:3]: r["forecast"] for r in history.forecast(spark.createDataFrame(x, columns)).collect()} for x in (rows, changed))
    assert len(first) == 18 and min(first.values()) >= 0
    assert {k: v for k, v in first.items() if k[2] <= last} == {k: v for k, v in second.items() if k[2] <= last}
    assert history.forecast(spark.createDataFrame([], columns)).count() == 0
