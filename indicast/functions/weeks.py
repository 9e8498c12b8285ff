"""Feed week labels.

A label ``YYYY-WW`` names the day 1 January of ``YYYY`` plus ``7 * WW`` days.
These are not ISO weeks: ``2020-01`` is 2020-01-08 and ``2020-53`` is
2021-01-06.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_WEEK_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"


def is_valid_year_week(col: Column | str) -> Column:
    """True for a non-NULL ``YYYY-WW`` label, False otherwise (never NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(YEAR_WEEK_PATTERN), F.lit(False))


def year_week_to_date(col: Column | str) -> Column:
    """Date of a ``YYYY-WW`` label; NULL for a NULL or malformed label."""
    c = F.col(col) if isinstance(col, str) else col
    year = F.substring(c, 1, 4).cast("int")
    week = F.substring(c, 6, 2).cast("int")
    return F.when(
        is_valid_year_week(c),
        F.date_add(F.make_date(year, F.lit(1), F.lit(1)), week * 7),
    )
