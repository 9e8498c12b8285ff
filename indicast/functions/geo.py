"""Planar, area-weighted centroids of multipolygons.

A geometry is ``array<array<array<struct<x,y>>>>``: polygons, their rings,
and ring points (closed, first point repeated last).  The first ring of a
polygon is its outer boundary, later rings are holes.

For an edge (x0, y0) -> (x1, y1) let ``c = x0*y1 - x1*y0``.  A ring has
signed area ``sum(c) / 2`` and moments ``sum((x0 + x1) * c) / 6`` and
``sum((y0 + y1) * c) / 6``.  Outer rings count with the sign that makes their
area positive and holes with the sign that makes theirs negative, so ring
direction does not matter.  The centroid is the total moment over the total
area, NULL when that area is 0.  Coordinates are raw degrees: no projection
or antimeridian handling.

Everything is built from Spark higher-order functions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ring_stats(ring: Column) -> Column:
    """struct(area, mx, my) of one closed ring, signed by its direction."""
    n = F.size(ring)
    heads = F.slice(ring, 1, F.greatest(n - 1, F.lit(0)))
    tails = F.slice(ring, 2, F.greatest(n - 1, F.lit(0)))
    edges = F.zip_with(
        heads,
        tails,
        lambda p, q: F.struct(
            (p["x"] * q["y"] - q["x"] * p["y"]).alias("c"),
            (p["x"] + q["x"]).alias("sx"),
            (p["y"] + q["y"]).alias("sy"),
        ),
    )
    zero = F.struct(
        F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")
    )
    return F.aggregate(
        edges,
        zero,
        lambda acc, e: F.struct(
            (acc["a"] + e["c"]).alias("a"),
            (acc["mx"] + e["sx"] * e["c"]).alias("mx"),
            (acc["my"] + e["sy"] * e["c"]).alias("my"),
        ),
        lambda t: F.struct(
            (t["a"] / 2.0).alias("a"), (t["mx"] / 6.0).alias("mx"), (t["my"] / 6.0).alias("my")
        ),
    )


def _oriented(stats: Column, is_outer: Column) -> Column:
    """Ring stats flipped so outer rings are positive and holes negative.

    ``stats`` must be a lambda variable (bound once), so referring to its
    fields several times does not repeat the ring computation.
    """
    sign = F.when(stats["a"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    sign = F.when(is_outer, sign).otherwise(-sign)
    return F.struct(
        (stats["a"] * sign).alias("a"), (stats["mx"] * sign).alias("mx"), (stats["my"] * sign).alias("my")
    )


def multipolygon_centroid(geometry: Column | str) -> Column:
    """struct(long, lat): the area-weighted centroid, NULL fields for zero area."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    ring_stats = F.flatten(
        F.transform(
            g,
            lambda poly: F.transform(
                poly, lambda ring, i: F.struct((i == 0).alias("outer"), _ring_stats(ring).alias("s"))
            ),
        )
    )
    oriented = F.transform(ring_stats, lambda r: _oriented(r["s"], r["outer"]))
    zero = F.struct(
        F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")
    )
    return F.aggregate(
        oriented,
        zero,
        lambda acc, r: F.struct(
            (acc["a"] + r["a"]).alias("a"),
            (acc["mx"] + r["mx"]).alias("mx"),
            (acc["my"] + r["my"]).alias("my"),
        ),
        lambda t: F.struct(
            F.when(t["a"] != 0, t["mx"] / t["a"]).alias("long"),
            F.when(t["a"] != 0, t["my"] / t["a"]).alias("lat"),
        ),
    )
