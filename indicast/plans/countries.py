"""Country attributes and country shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicast.functions.geo import multipolygon_centroid
from indicast.functions.text import decimal_comma_to_double, strip_unicode
from indicast.schemas import PROFILE_RENAMES, PROFILE_TEXT_MEASURES


def profiles_for_join(profiles: DataFrame) -> DataFrame:
    """Attribute rows keyed by stripped name, renamed to global-table names.

    ``population`` is dropped so the feed's population wins; ``region`` keeps
    its padding.  Repeated names are kept (they multiply joined rows).
    """
    return profiles.select(
        strip_unicode("country").alias("__country_key"),
        *[F.col(src).alias(dst) for src, dst in PROFILE_RENAMES.items()],
    )


def numeric_attributes(profiles: DataFrame) -> DataFrame:
    """Attribute rows with cleaned names and the fifteen decimal-comma text
    measures read as doubles (``'48,0'`` -> 48.0; unreadable -> NULL)."""
    return profiles.select(
        strip_unicode("country").alias("country"),
        strip_unicode("region").alias("region"),
        F.col("population"),
        F.col("area_sq_mi").alias("area_in_sqr_mi"),
        F.col("gdp_per_capita").alias("gpd_per_capita"),
        *[decimal_comma_to_double(src).alias(PROFILE_RENAMES[src]) for src in PROFILE_TEXT_MEASURES],
    )


def centroids(shapes: DataFrame) -> DataFrame:
    """Planar area-weighted centroid (longitude, latitude) per shape row.

    The centroid struct is computed once in its own projection and its two
    fields read afterwards, so the polygon sums are not evaluated twice.
    """
    c = shapes.select("iso_a3", "name", multipolygon_centroid("geometry").alias("__c"))
    return c.select("iso_a3", "name", F.col("__c.long").alias("country_long"), F.col("__c.lat").alias("country_lat"))

# The attribute measures stated in SQL (DuckDB dialect); the tests compare
# :func:`numeric_attributes` with it.  Trimmed characters: Unicode white space.
_WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"
NUMERIC_ATTRIBUTES_SQL = f"""
SELECT trim(country, {_WS}) AS country, trim(region, {_WS}) AS region, population,
       area_sq_mi AS area_in_sqr_mi, gdp_per_capita AS gpd_per_capita,
       {", ".join(f"try_cast(replace({src}, ',', '.') AS DOUBLE) AS {PROFILE_RENAMES[src]}" for src in PROFILE_TEXT_MEASURES)}
FROM country_profiles
"""
