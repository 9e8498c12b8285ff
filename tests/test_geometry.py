"""Centroids of hand-computed shapes: a square with a hole, two squares."""

import pytest
from pyspark.sql import types as T

from indicast.plans.countries import centroids
from indicast.schemas import SHAPES_SCHEMA


def ring(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return list(reversed(pts)) if clockwise else pts


def test_hole_and_islands(spark):
    rows = [
        ("AAA", "square with hole", [[ring(0, 0, 4, 4), ring(0.5, 0.5, 1.5, 1.5)]]),
        ("AAB", "same, other ring directions", [[ring(0, 0, 4, 4, True), ring(0.5, 0.5, 1.5, 1.5, True)]]),
        ("BBB", "two squares", [[ring(0, 0, 2, 2)], [ring(10, 0, 11, 1, True)]]),
        ("ZZZ", "degenerate line", [[[(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]]]),
        ("-99", "disputed", [[ring(1, 1, 3, 3)]]),
    ]
    data = [(c, n, [[[{"x": float(x), "y": float(y)} for x, y in r] for r in poly] for poly in g]) for c, n, g in rows]
    df = spark.createDataFrame(data, SHAPES_SCHEMA)
    got = {r.iso_a3: (r.country_long, r.country_lat) for r in centroids(df).collect()}
    assert got["AAA"] == pytest.approx((31 / 15, 31 / 15))
    assert got["AAB"] == pytest.approx((31 / 15, 31 / 15))
    assert got["BBB"] == pytest.approx((2.9, 0.9))
    assert got["ZZZ"] == (None, None)
    assert got["-99"] == pytest.approx((2.0, 2.0))


def test_schema_types(spark):
    df = spark.createDataFrame([], SHAPES_SCHEMA)
    out = centroids(df)
    assert out.schema["country_long"].dataType == T.DoubleType()
