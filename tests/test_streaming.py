"""Streams: restartable rates refresh and the running vaccination roll-up."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from indicast import jobs
from indicast.plans import rates, vaccinations
from indicast.sinks.store import SnapshotStore
from indicast.streaming.vaccinations import ROLLUP_TABLE, VACCINATION_ROW_SCHEMA, _add_batches
from indicast.streaming import refresh, vaccinations as vstream
from indicast.schemas import FEED_COLUMNS, FEED_RECORD_SCHEMA, PROFILE_COLUMNS, PROFILE_TYPES, SHAPES_SCHEMA, VACCINATION_COLUMNS


def _land(records, folder, ids):
    for did in ids:
        rows = records.where(F.col("delivery_id") == did).orderBy("record_pos").collect()
        with open(os.path.join(folder, f"weekly_counts_{did}.json"), "w") as fh:
            json.dump([{c: r[c] for c in FEED_COLUMNS} for r in rows], fh)


def test_rates_stream_restarts_and_equals_replay(spark, sf0001):
    d, r = jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)
    order = [x.delivery_id for x in d.orderBy("delivered_at", "delivery_id").collect()]
    landing = tempfile.mkdtemp(prefix="landing-")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rates-"))
    ckpt = os.path.join(store.root, "_ckpt")
    _land(r, landing, order[:1])
    refresh.run_rates_refresh(spark, landing, d, store, ckpt).awaitTermination()
    first_versions = store.versions("covid_19_rates")
    _land(r, landing, order[1:])
    refresh.run_rates_refresh(spark, landing, d, store, ckpt).awaitTermination()
    refresh.run_rates_refresh(spark, landing, d, store, ckpt).awaitTermination()
    assert len(store.versions("covid_19_rates")) == len(first_versions) + (1 if len(order) > 1 else 0)
    got, want = refresh.rates_table(store), rates.replay(d, r)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_refresh_after_a_full_load_and_with_a_new_checkpoint(spark, sf0001):
    d, r = jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)
    order = [x.delivery_id for x in d.orderBy("delivered_at", "delivery_id").collect()]
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rates-"))
    jobs.load_full_into(store, d, r)
    want = rates.replay(d, r)
    for late, ids in enumerate((order[2:], order[1:2])):     # the second run lands an older delivery
        landing = tempfile.mkdtemp(prefix="landing-")
        _land(r, landing, ids)
        refresh.run_rates_refresh(spark, landing, d, store, f"{store.root}/_ckpt{late}").awaitTermination()
    got = refresh.rates_table(store)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_broken_and_unlisted_files_stop_the_run_and_are_read_again(spark, sf0001):
    d, r = jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)
    first = d.orderBy("delivered_at", "delivery_id").first().delivery_id
    landing = tempfile.mkdtemp(prefix="landing-")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rates-"))
    run = lambda manifest: refresh.run_rates_refresh(spark, landing, manifest, store, f"{store.root}/_ckpt").awaitTermination()
    _land(r, landing, [first])
    with pytest.raises(Exception, match="missing from the manifest"):
        run(d.where(F.col("delivery_id") != first))
    path = os.path.join(landing, f"weekly_counts_{first}.json")
    whole = open(path).read()
    with open(path, "w") as f:
        f.write(whole[:len(whole) // 2])                     # deliberately cut short
    with pytest.raises(Exception, match="not a JSON array"):
        run(d)
    assert not store.exists("covid_19_rates")
    with open(path, "w") as f:
        f.write(whole)
    run(d)
    assert refresh.rates_table(store).count() > 0


def test_vaccination_stream_equals_batch(spark, sf0001):
    v, cm = jobs.vaccination_rows(spark, sf0001), jobs.code_map(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="vlanding-")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="vroll-"))
    ckpt = os.path.join(store.root, "_ckpt")
    parts = v.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.parquet(os.path.join(landing, f"part{i}"))
        if i == 1:
            vstream.run_rollup(spark, os.path.join(landing, "part*"), store, ckpt).awaitTermination()
    vstream.run_rollup(spark, os.path.join(landing, "part*"), store, ckpt).awaitTermination()
    got, want = vstream.rollup_table(store, cm), vaccinations.prepare(v, cm)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_daily_run_retries_once():
    calls, slept = [], []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("transient")
        return "ok"

    out = refresh.daily_run([("rates", flaky), ("global", lambda: "done")], sleep=slept.append)
    assert out == ["ok", "done"] and slept == [300.0]


def test_daily_refresh_matches_batch_pipeline(spark, sf0001):
    from indicast.plans import global_table
    from indicast.plans.countries import centroids

    d, r = jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)
    v, cm = jobs.vaccination_rows(spark, sf0001), jobs.code_map(spark, sf0001)
    prof, shp = jobs.profiles(spark, sf0001), jobs.shapes(spark, sf0001)
    feed_landing = tempfile.mkdtemp(prefix="dfeed-")
    vacc_landing = tempfile.mkdtemp(prefix="dvacc-")
    _land(r, feed_landing, [x.delivery_id for x in d.orderBy("delivered_at", "delivery_id").collect()])
    v.write.mode("append").parquet(os.path.join(vacc_landing, "batch1"))
    store = refresh.run_daily_refresh(
        spark, feed_landing=f"{feed_landing}", manifest=d, vaccination_landing=os.path.join(vacc_landing, "batch*"),
        profiles=prof, code_map=cm, shapes=shp, root=tempfile.mkdtemp(prefix="daily-"),
        now=global_table.DEFAULT_NOW, vaccination_format="parquet",
    )
    got = store.read(refresh.GLOBAL_TABLE)
    empty = spark.createDataFrame([], global_table.build(rates.replay(d, r), prof, vaccinations.prepare(v, cm), centroids(shp)).schema)
    want = global_table.update(empty, rates.replay(d, r), prof, vaccinations.prepare(v, cm), centroids(shp))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


WEEKS = ("2021-01", "2021-02")
FEED = [  # made up: (delivery, kind, delivered on day, records of (country code, week, count))
    (1, "full", 1, [("AAA", 0, 10), ("BBB", 0, 20), ("BBB", 1, 21)]),
    (2, "daily", 2, [("AAA", 0, 11), ("CCC", 1, 30)]),
    (3, "full", 4, [("AAA", 0, 12), ("AAA", 1, 13), ("DDD", 0, 40)]),
    (4, "daily", 5, [("BBB", 1, 22), ("AAA", 1, 14)]),
    (5, "daily", 5, [("AAA", 1, 15), ("EEE", 0, 50)]),
    (6, "daily", 3, [("CCC", 0, 31), ("DDD", 0, 41)]),
    (7, "daily", 6, []),
]


def _made_up_feed(spark, folder):
    record = lambda code, week, n: {"country": code, "country_code": code, "indicator": "cases", "year_week": WEEKS[week],
                                    "population": 1000, "weekly_count": n}
    def land(deliveries):
        for d, _, _, rows in FEED:
            if d in deliveries:
                with open(os.path.join(folder, f"weekly_counts_{d}.json"), "w") as fh:
                    json.dump([record(*r) for r in rows], fh)
    day = lambda n: dt.datetime(2021, 3, n)
    manifest = spark.createDataFrame([(d, kind, day(at)) for d, kind, at, _ in FEED],
                                     "delivery_id long, kind string, delivered_at timestamp_ntz")
    rows = [(d, i, *[record(*r).get(c) for c in FEED_COLUMNS]) for d, _, _, rs in FEED for i, r in enumerate(rs)]
    rows = [tuple(float(v) if c == "weekly_count" else v for c, v in zip(FEED_RECORD_SCHEMA.names, r)) for r in rows]
    return land, manifest, spark.createDataFrame(rows, FEED_RECORD_SCHEMA)


@pytest.mark.parametrize("runs", [
    [[1, 2, 3, 4, 5, 6, 7]],
    [[4, 5], [3]],              # a full delivery lands after newer daily ones
    [[3], [6, 2], [1]],         # daily and full deliveries older than the full load
    [[5], [4], [1, 3]],         # two deliveries of one moment, the later first
    [[7, 6], [5, 2], [4, 3, 1]],
])
def test_stream_equals_replay_in_any_order(spark, runs):
    landing = tempfile.mkdtemp(prefix="landing-")
    land, manifest, records = _made_up_feed(spark, landing)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="rates-"))
    landed = []
    for ids in runs:
        landed += ids
        land(ids)
        refresh.run_rates_refresh(spark, landing, manifest, store, f"{store.root}/_ckpt").awaitTermination()
        want = rates.replay(manifest.where(F.col("delivery_id").isin(landed)), records)
        assert sorted(refresh.rates_table(store).collect(), key=repr) == sorted(want.collect(), key=repr)


def _land_csv(rows, folder, name, columns):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(",".join(columns) + "\n")
        for r in rows:
            fh.write(",".join("" if r.get(c) is None else str(r[c]) for c in columns) + "\n")


def test_daily_run_is_the_same_however_files_are_grouped(spark):
    # made-up countries, codes and vaccination figures
    profiles = spark.createDataFrame([("AAA", "NORTH ", 5)], "country string, region string, area_sq_mi long")
    for c in PROFILE_COLUMNS:
        if c not in profiles.columns:
            profiles = profiles.withColumn(c, F.lit(None).cast(PROFILE_TYPES[c]))
    codes = spark.createDataFrame([("AA", "AAA"), ("BB", "BBB")], "iso2 string, iso3 string")
    shapes = spark.createDataFrame([], SHAPES_SCHEMA)
    columns = list(VACCINATION_COLUMNS)
    figures = [{"date": "2021-01-08", "location_key": "AA", "new_persons_vaccinated": 5}, {"date": "2021-01-08", "location_key": "AA_1", "new_persons_vaccinated": 7},
               {"date": "2021-01-15", "location_key": "BB", "cumulative_persons_vaccinated": 9}, {"date": "bad", "location_key": "BB", "new_persons_vaccinated": 1}]
    csv_files = {"a.csv": (figures[:1], columns), "b.csv": (figures[1:2], columns[::-1]), "c c.csv": (figures[2:], [*columns[3:], "more", *columns[:3]])}

    def run(groups):
        feed, csv = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="csv-")
        land, manifest, _ = _made_up_feed(spark, feed)
        root = tempfile.mkdtemp(prefix="daily-")
        for deliveries, files in groups:
            land(deliveries)
            for f in files:
                _land_csv(csv_files[f][0], csv, f, csv_files[f][1])
            store = refresh.run_daily_refresh(spark, feed_landing=feed, manifest=manifest, vaccination_landing=csv, profiles=profiles,
                                              code_map=codes, shapes=shapes, root=root, retries=0)
        return sorted(store.read(refresh.GLOBAL_TABLE).collect(), key=repr)

    whole = run([([1, 2, 3, 4, 5, 6, 7], list(csv_files))])
    assert whole == run([([4, 7], ["c c.csv"]), ([3, 1], []), ([], ["b.csv", "a.csv"]), ([2, 5, 6], []), ([], [])])
    found = {(r.country_code, str(r.date)): r for r in whole}
    assert set(found) == {("AAA", "2021-01-08"), ("AAA", "2021-01-15"), ("BBB", "2021-01-15"), ("DDD", "2021-01-08"), ("EEE", "2021-01-08")}
    assert found["AAA", "2021-01-08"].new_persons_vaccinated == 12 and found["AAA", "2021-01-08"].region == "NORTH "
    assert found["BBB", "2021-01-15"].cumulative_persons_vaccinated == 9
    assert {r.updated_at for r in whole} == {dt.datetime(2021, 3, 6)}


def test_a_batch_joins_the_stored_rollup_in_one_shuffle(spark, tmp_path):
    plans = []

    class Watched(SnapshotStore):
        def write(self, table, df, **options):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().write(table, df, **options)

    # made-up vaccination figures
    (tmp_path / "metadata").write_text('{"id":"1"}')
    rows = spark.createDataFrame([("2021-01-01", "AA_1", *[n] * 6) for n in (1, None, 4)], VACCINATION_ROW_SCHEMA)
    store = Watched(spark, f"{tmp_path}/tables")
    add = _add_batches(store, str(tmp_path), lambda batch: batch)
    for batch_id in (0, 1, 1):
        add(rows, batch_id)
    assert [r["new_persons_vaccinated"] for r in store.read(ROLLUP_TABLE).collect()] == [10]
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
