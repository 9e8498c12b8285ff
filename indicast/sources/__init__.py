"""Readers: Parquet tables, feed JSON arrays, landed CSV, zipped CSV,
GeoJSON polygons and JDBC tables."""

from indicast.sources.tables import read_table

__all__ = ["read_table"]
