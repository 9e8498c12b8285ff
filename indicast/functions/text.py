"""Text cleaning for join keys and attribute values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including the four information
# separators (U+001C..U+001F) that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


# Casting alone would also read "48d" and "NaN".
_PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(col: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def location_prefix(col: Column | str) -> Column:
    """Text before the first ``_`` (the whole value if none; NULL stays NULL)."""
    return F.substring_index(_col(col), "_", 1)


def location_level(col: Column | str) -> Column:
    """0 for a national key, 1 for one ``_`` (region), 2 for more (area)."""
    c = _col(col)
    parts = F.size(F.split(c, "_", -1)) - 1
    return F.when(c.isNull(), None).otherwise(F.least(parts, F.lit(2)))


def decimal_comma_to_double(col: Column | str) -> Column:
    """Read ``'48,0'`` as 48.0; NULL, empty or unreadable text gives NULL."""
    plain = F.regexp_replace(_col(col), ",", ".")
    return F.when(plain.rlike(_PLAIN_DECIMAL), plain.try_cast("double"))
