"""The ranking reports on a small view whose results were worked out by hand."""

import datetime as dt

import pytest

from indicast.plans import reports

COLUMNS = ("country string, country_code string, region string, population long, indicator string, date date, "
           "cumulative_count long, gpd_per_capita double")
W29, W30, W31 = dt.date(2020, 7, 22), dt.date(2020, 7, 29), dt.date(2020, 8, 5)
# Made-up countries; regions keep their padding.
ROWS = [
    ("Alpha", "AAA", "NORTH  ", 1000, "cases", W29, 10, 700.0),
    ("Alpha", "AAA", "NORTH  ", 1000, "cases", W30, 30, 700.0),
    ("Alpha", "AAA", "NORTH  ", 1000, "cases", W31, 100, 700.0),
    ("Beta", "BBB", "SOUTH  ", 4000, "cases", W29, 50, 30000.0),
    ("Beta", "BBB", "SOUTH  ", 4000, "cases", W30, 0, 30000.0),
    ("Gamma d'Or", "CCC", None, 500, "cases", W30, 5, None),
    ("EU/EEA (total)", None, None, 5500, "cases", W30, 85, None),
    ("Alpha", "AAA", "NORTH  ", 1000, "deaths", W30, 999, 700.0),
]


@pytest.fixture()
def view(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_highest_count_takes_date_and_count_on_their_own(view):
    assert values(reports.highest_count(view)) == [(W30, 50, "Beta")]


def test_lowest_counts_keep_the_rollup(view):
    assert values(reports.lowest_counts(view)) == [
        (W30, 5, "Gamma d'Or"), (W30, 30, "Alpha"), (W30, 50, "Beta"), (W30, 85, "EU/EEA (total)")]
    assert len(values(reports.lowest_counts(view, k=2))) == 2


def test_top_counts_have_no_cutoff(view):
    label = "GDP ($ per capita)"
    assert values(reports.top_counts_gdp(view)) == [(100, "Alpha", label), (50, "Beta", label), (5, "Gamma d'Or", label)]
    assert values(reports.top_counts_gdp(view, use_gdp=True))[0] == (100, "Alpha", "700.0")


def test_region_ratio_in_falling_order(view):
    assert values(reports.region_ratio(view)) == [(2.0, "cases", "NORTH  "), (1.5, "cases", None), (0.625, "cases", "SOUTH  ")]


def test_nulls_rank_largest_and_ties_go_by_name(spark, view):
    more = view.union(spark.createDataFrame([
        ("Delta", "DDD", "EAST", 0, "cases", W30, None, None), ("Aleph", "ALE", "EAST", 0, "cases", W30, 50, None),
        (None, None, "EAST", 0, "cases", W30, 700, None)], COLUMNS))
    assert [r[2] for r in values(reports.highest_count(more, k=3))] == ["Delta", "Aleph", "Beta"]
    assert values(reports.lowest_counts(more))[-1] == (W30, None, "Delta")
    assert values(reports.region_ratio(more))[0] == (None, "cases", "EAST")
