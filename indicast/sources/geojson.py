"""Country polygons from a GeoJSON FeatureCollection.

A Polygon is wrapped as a one-part MultiPolygon so every row has the same
``array<array<array<struct<x,y>>>>`` shape (polygons, rings, points).  Point,
ring and polygon order, ring direction and closing points are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FC = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("iso_a3", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])

_POLY = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def _points(ring):
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def read_geojson_shapes(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: iso_a3, name and the multipolygon geometry."""
    fc = spark.read.option("multiLine", True).schema(_FC).json(path)
    feats = fc.select(F.explode("features").alias("f"))
    coords = F.col("f.geometry.coordinates")
    multi = F.when(
        F.col("f.geometry.type") == "Polygon", F.array(F.from_json(coords, _POLY))
    ).otherwise(F.from_json(coords, _MULTI))
    geometry = F.transform(multi, lambda poly: F.transform(poly, _points))
    return feats.select(
        F.col("f.properties.iso_a3").alias("iso_a3"),
        F.col("f.properties.name").alias("name"),
        geometry.alias("geometry"),
    )
