"""Column expressions: week labels, text cleaning, codes, dates, geometry."""

from indicast.functions.text import strip_unicode, location_prefix, decimal_comma_to_double
from indicast.functions.weeks import is_valid_year_week, year_week_to_date
from indicast.functions.dates import parse_iso_date
from indicast.functions.geo import multipolygon_centroid

__all__ = [
    "strip_unicode",
    "location_prefix",
    "decimal_comma_to_double",
    "is_valid_year_week",
    "year_week_to_date",
    "parse_iso_date",
    "multipolygon_centroid",
]
