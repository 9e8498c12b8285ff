"""Calendar date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` calendar date, or NULL when NULL, empty or invalid
    (``2021/03/15`` and ``2022-02-30`` both give NULL).

    Spark's cast also takes shorter and longer spellings.  With ten characters,
    hyphens in these two places and a digit at the end, only this one is left.  That
    is faster than a regular expression, and every vaccination row passes here.
    """
    c = F.col(col) if isinstance(col, str) else col
    at = lambda place: F.substring(c, place, 1)
    shaped = (F.length(c) == 10) & (at(5) == "-") & (at(8) == "-") & at(10).between("0", "9")
    return F.when(shaped, c.try_cast("date"))


def date_to_string(col: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Format a date or timestamp as text (for keys that must be text)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, pattern)
