"""Alerts against a plain loop over deliveries, and over files landing in parts."""

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow.parquet as pq

from indicast import jobs
from indicast.schemas import FEED_COLUMNS
from indicast.sinks.store import SnapshotStore
from indicast.streaming import alerts


def plain_alerts(deliveries, records, threshold):
    newest, open_, found = {}, {}, []
    for d in sorted(deliveries, key=lambda d: (d["delivered_at"], d["delivery_id"])):
        readings = {}
        for r in sorted((r for r in records if r["delivery_id"] == d["delivery_id"]), key=lambda r: r["record_pos"]):
            week = re.fullmatch(r"(\d{4})-(\d{2})", r["year_week"] or "")
            if r["indicator"] == "cases" and r["rate_14_day"] is not None and week and r["country_code"]:
                date = dt.date(int(week[1]), 1, 1) + dt.timedelta(days=7 * int(week[2]))
                if r["country_code"] not in readings or date > readings[r["country_code"]][0]:
                    readings[r["country_code"]] = (date, r["rate_14_day"])
        for code, (date, rate) in readings.items():
            if date < newest.get(code, date):
                continue
            newest[code] = date
            if rate >= threshold and code in open_:
                open_[code][4] = max(open_[code][4], rate)
            elif rate >= threshold:
                open_[code] = [code, d["delivery_id"], d["delivered_at"], date, rate, None, None]
                found.append(open_[code])
            elif code in open_:
                open_.pop(code)[5:] = [d["delivery_id"], d["delivered_at"]]
    return sorted(map(tuple, found), key=repr)


def test_alerts_equal_a_plain_loop(spark, sf001, odd):
    for folder in (sf001, odd):
        tables = [pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in ("feed_deliveries", "rate_records")]
        found = alerts.readings(jobs.deliveries(spark, folder), jobs.records(spark, folder)).cache()
        for threshold in (200.0, 5.0):
            want = plain_alerts(*tables, threshold)
            assert sorted(map(tuple, alerts.find_alerts(found, threshold).collect()), key=repr) == want and want
        found.unpersist()


def test_parts_of_a_stream_give_the_same_alerts(spark):
    # made-up deliveries of one country's case rates
    rates = [150.0, 250.0, 300.0, 199.0, 210.0]
    deliveries = [{"delivery_id": i, "kind": "daily", "delivered_at": dt.datetime(2021, 2, 1 + i)} for i in range(5)]
    records = [dict.fromkeys(FEED_COLUMNS) | {"delivery_id": i, "record_pos": 0, "country_code": "AAA", "indicator": "cases",
                                              "year_week": f"2021-0{1 + i}", "rate_14_day": rate} for i, rate in enumerate(rates)]
    manifest = spark.createDataFrame([tuple(d.values()) for d in deliveries], "delivery_id long, kind string, delivered_at timestamp_ntz")
    landing = tempfile.mkdtemp(prefix="landing-")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="alerts-"))
    for ids in ([0, 3], [], [4, 1, 2]):
        for i in ids:
            with open(os.path.join(landing, f"weekly_counts_{i}.json"), "w") as fh:
                json.dump([{c: records[i][c] for c in FEED_COLUMNS}], fh)
        alerts.run_rate_watch(spark, landing, manifest, store, f"{store.root}/_ckpt").awaitTermination()
    found = sorted(map(tuple, alerts.rate_alerts(store).collect()), key=repr)
    assert found == plain_alerts(deliveries, records, 200.0) and [(r[1], r[4], r[5]) for r in found] == [(1, 300.0, 3), (4, 210.0, None)]
