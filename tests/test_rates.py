"""Rates loading and the closed-form replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indicast import jobs
from indicast.plans import rates
from indicast.schemas import DELIVERY_SCHEMA, FEED_RECORD_SCHEMA, RATES_SCHEMA

T0 = dt.datetime(2020, 8, 1, 6, 0, 0)


def feed(spark, rows, deliveries):
    recs = spark.createDataFrame(rows, FEED_RECORD_SCHEMA)
    dels = spark.createDataFrame(deliveries, DELIVERY_SCHEMA)
    return dels, recs


def rec(did, pos, country, code, indicator, week, weekly, cumulative, population=1000, rate=None, note=None):
    return (did, pos, country, code, "EUROPE", population, indicator, week, "src", note, weekly, cumulative, rate)


# Made-up feed records for the test: countries, codes and counts are invented.
GOLDEN = [
    rec(1, 0, "Alpha ", "AAA", "cases", "2020-29", 10.0, 10.0),
    rec(1, 1, "Alpha", "AAA", "cases", "2020-30", 20.9, 30.0),
    rec(1, 2, "Alpha", "AAA", "cases", "2020-31", 70.0, 100.0),
    rec(1, 3, "Alpha", "AAA", "deaths", "2020-30", 1.0, 1.0),
    rec(1, 4, "Beta", "BBB", "cases", "2020-29", 50.0, 50.0, population=4000),
    rec(1, 5, "Beta", "BBB", "cases", "2020-30", None, None, population=4000),
    rec(1, 6, "Gamma d'Or", "CCC", "cases", "2020-30", 5.0, 5.0, population=500),
    rec(1, 7, "EU/EEA (total)", None, "cases", "2020-30", 25.0, 85.0, population=5500),
    rec(1, 8, "Bad", "BAD", "cases", "2020-W30", 1.0, 1.0),
    rec(1, 9, "Bad", "BAD", "cases", None, 1.0, 1.0),
]


def test_week_dates(spark):
    from indicast.functions.weeks import year_week_to_date

    df = spark.createDataFrame([("2020-01",), ("2020-53",), ("2020-29",), ("2020-W05",), (None,)], "w string")
    got = [r[0] for r in df.select(year_week_to_date("w")).collect()]
    assert got == [dt.date(2020, 1, 8), dt.date(2021, 1, 6), dt.date(2020, 7, 22), None, None]


def test_full_load_golden(spark):
    dels, recs = feed(spark, GOLDEN, [(1, "a.json", "full", T0, 10)])
    out = {(r.country_code, r.date): r for r in rates.load_full(dels, recs).collect()}
    assert len(out) == 7
    assert (("AAA", dt.date(2020, 7, 29))) in out and out[("AAA", dt.date(2020, 7, 29))].indicator == "cases"
    assert out[("AAA", dt.date(2020, 7, 29))].weekly_count == 20
    beta = out[("BBB", dt.date(2020, 7, 29))]
    assert (beta.weekly_count, beta.cumulative_count, beta.rate_14_day) == (0, 0, None)
    assert out[(None, dt.date(2020, 7, 29))].country == "EU/EEA (total)"
    assert all(r.updated_at == T0 for r in out.values())


def test_daily_upsert_keeps_null_code_and_adds_empty_code(spark):
    dels = [(1, "a.json", "full", T0, 10), (2, "a.json", "daily", T0 + dt.timedelta(days=1), 10)]
    rows = GOLDEN + [(2,) + r[1:] for r in GOLDEN]
    d, r = feed(spark, rows, dels)
    full = rates.load_full(d, r)
    once = rates.apply_daily(full, d, r, delivery_id=2)
    assert once.count() == 8
    codes = sorted([x.country_code for x in once.where(F.col("country") == "EU/EEA (total)").collect()], key=str)
    assert codes == ["", None]
    twice = rates.apply_daily(once, d, r, delivery_id=2, now=T0 + dt.timedelta(days=9))
    cols = [c for c in once.columns if c != "updated_at"]
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0
    assert twice.count() == 8


def test_revised_row_replaced_and_new_week_added(spark):
    dels = [(1, "a.json", "full", T0, 10), (2, "b.json", "daily", T0 + dt.timedelta(days=7), 2)]
    daily = [rec(2, 0, "Alpha", "AAA", "cases", "2020-30", 25.0, 35.0), rec(2, 1, "Alpha", "AAA", "cases", "2020-32", 1.0, 101.0)]
    d, r = feed(spark, GOLDEN + daily, dels)
    out = rates.replay(d, r)
    assert out.count() == 8
    row = out.where((F.col("country_code") == "AAA") & (F.col("date") == dt.date(2020, 7, 29))).first()
    assert (row.weekly_count, row.updated_at) == (25, T0 + dt.timedelta(days=7))


def brute_force(spark, d, r):
    """Apply deliveries one at a time, in arrival order."""
    order = d.orderBy("delivered_at", "delivery_id").select("delivery_id", "kind").collect()
    state = spark.createDataFrame([], RATES_SCHEMA)
    for row in order:
        if row.kind == "full":
            state = rates.load_full(d, r, delivery_id=row.delivery_id)
        else:
            state = rates.apply_daily(state, d, r, delivery_id=row.delivery_id)
        state = state.checkpoint()
    return state


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_replay_equals_one_by_one(spark, request, which):
    folder = request.getfixturevalue(which)
    d, r = jobs.deliveries(spark, folder), jobs.records(spark, folder)
    fast, slow = rates.replay(d, r), brute_force(spark, d, r)
    assert fast.count() == slow.count()
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_as_of_before_everything_is_empty(spark, sf0001):
    d, r = jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)
    assert rates.replay(d, r, as_of=dt.datetime(1990, 1, 1)).count() == 0


def test_change_counts_add_up(spark, odd):
    cc = jobs.upsert_change_counts(spark, odd)
    d = jobs.deliveries(spark, odd)
    assert cc.count() == d.count()
    bad = cc.where(
        F.col("records") != F.col("quarantined") + F.col("deduplicated") + F.col("inserted") + F.col("updated") + F.col("unchanged")
    )
    assert bad.count() == 0
    full = d.where("kind = 'full'").select("delivery_id").first()[0]
    row = cc.where(F.col("delivery_id") == full).first()
    assert row.updated == 0 and row.unchanged == 0


def test_change_counts_against_states(spark, sf0001):
    """inserted/updated/unchanged agree with the table states of a one-by-one replay."""
    d, r = jobs.deliveries(spark, sf0001), jobs.records(spark, sf0001)
    cc = {x.delivery_id: x for x in rates.change_counts(d, r).collect()}
    order = d.orderBy("delivered_at", "delivery_id").select("delivery_id", "kind").collect()
    state = spark.createDataFrame([], RATES_SCHEMA)
    cols = [c for c in RATES_SCHEMA.fieldNames() if c != "updated_at"]
    for row in order:
        if row.kind == "full":
            batch = rates.load_full(d, r, delivery_id=row.delivery_id)
            assert cc[row.delivery_id].inserted == batch.count()
            state = batch.checkpoint()
            continue
        batch = rates.daily_batch(d, r, delivery_id=row.delivery_id).checkpoint()
        keys = ["country_code", "date", "indicator"]
        present = batch.join(state.select(*keys), keys, "left_semi")
        same = present.select(*cols).intersectAll(state.select(*cols)).count()
        assert cc[row.delivery_id].inserted == batch.count() - present.count()
        assert cc[row.delivery_id].unchanged == same
        assert cc[row.delivery_id].updated == present.count() - same
        state = rates.apply_daily(state, d, r, delivery_id=row.delivery_id).checkpoint()


def test_upsert_rejects_repeated_batch_keys(spark):
    from indicast.operators.core import upsert

    target = spark.createDataFrame([("A", 1), (None, 2)], "k string, v long")
    ok = spark.createDataFrame([("A", 5), (None, 6), (None, 7)], "k string, v long")
    assert sorted(upsert(target, ok, ["k"]).collect(), key=lambda r: (str(r.k), r.v)) == [("A", 5), (None, 2), (None, 6), (None, 7)]
    bad = spark.createDataFrame([("B", 1), ("B", 2)], "k string, v long")
    with pytest.raises(Exception, match="repeats key"):
        upsert(target, bad, ["k"]).collect()
