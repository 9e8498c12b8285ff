"""Reusable DataFrame operators: fills, keep-first dedup, keyed upsert,
grouped maxima, ratios and ranked limits."""

from indicast.operators.core import (
    fill_nulls,
    keep_first,
    upsert,
    group_max,
    ratio_of_sums,
    count_having,
    top_k,
    bottom_k,
)

__all__ = [
    "fill_nulls",
    "keep_first",
    "upsert",
    "group_max",
    "ratio_of_sums",
    "count_having",
    "top_k",
    "bottom_k",
]
