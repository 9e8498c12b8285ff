"""Reports over the rates table and the global table.

The ranking reports keep the long-standing semantics of their SQL: maxima
are independent (the date and the count of a row can come from different
rows), counts are ranked raw, and NULLs rank as the largest values.  Every
limit is preceded by a deterministic tie-break.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicast.functions.text import strip_unicode
from indicast.operators.core import count_having, group_max, ratio_of_sums, top_k, bottom_k
from indicast.schemas import GLOBAL_COLUMNS, ROLLUP_COUNTRY

DEFAULT_CUTOFF = _dt.date(2020, 7, 31)
GDP_LABEL = "GDP ($ per capita)"


def _cutoff(df: DataFrame, indicator: str, cutoff) -> DataFrame:
    cond = F.col("indicator") == F.lit(indicator)
    if cutoff is not None:
        cond = cond & (F.col("date") <= F.lit(cutoff))
    return df.where(cond)


def highest_count(view: DataFrame, cutoff=DEFAULT_CUTOFF, indicator="cases", exclude=ROLLUP_COUNTRY, k=1) -> DataFrame:
    """Country with the highest cumulative count by the cutoff (roll-up and
    NULL countries excluded); independent maxima of date and count."""
    rows = _cutoff(view, indicator, cutoff).where(F.col("country") != F.lit(exclude))
    g = group_max(rows, ["country"], {"Closest Date": "date", "Cumulative Count": "cumulative_count"})
    return top_k(g, "Cumulative Count", k, tiebreak=["country"]).select("Closest Date", "Cumulative Count", "country")


def lowest_counts(view: DataFrame, cutoff=DEFAULT_CUTOFF, indicator="cases", k=10) -> DataFrame:
    """The ten countries with the lowest cumulative count by the cutoff;
    the roll-up is kept."""
    rows = _cutoff(view, indicator, cutoff)
    g = group_max(rows, ["country"], {"Closest Date": "date", "Cumulative Count": "cumulative_count"})
    return bottom_k(g, "Cumulative Count", k, tiebreak=["country"]).select("Closest Date", "Cumulative Count", "country")


def top_counts_gdp(view: DataFrame, indicator="cases", exclude=ROLLUP_COUNTRY, k=10,
                   use_gdp: bool = False) -> DataFrame:
    """Ten countries with the highest cumulative count, no cutoff.

    By default the GDP column carries the literal text of its label, as the
    long-standing SQL aggregates a string constant; ``use_gdp=True`` reports
    the largest ``gpd_per_capita`` instead.
    """
    rows = _cutoff(view, indicator, None).where(F.col("country") != F.lit(exclude))
    gdp = F.max("gpd_per_capita").cast("string") if use_gdp else F.lit(GDP_LABEL)
    g = rows.groupBy("country").agg(F.max("cumulative_count").alias("Cumulative Count"), gdp.alias(GDP_LABEL))
    return top_k(g, "Cumulative Count", k, tiebreak=["country"]).select("Cumulative Count", "country", GDP_LABEL)


def region_ratio(view: DataFrame, cutoff=DEFAULT_CUTOFF, indicator="cases") -> DataFrame:
    """Summed cumulative counts as a percentage of summed population per
    region (padding kept) by the cutoff; NULL for a zero population sum."""
    rows = _cutoff(view, indicator, cutoff)
    g = ratio_of_sums(rows, ["region", "indicator"], "cumulative_count", "population", "Population Density")
    return g.orderBy(F.desc_nulls_first("Population Density"), F.asc_nulls_last("region")).select(
        "Population Density", F.col("indicator").alias("Indicator"), "region"
    )


def duplicates(view: DataFrame) -> DataFrame:
    """(date, indicator, country_code) combinations held by several rows."""
    return count_having(view, ["date", "indicator", "country_code"], 2, "count")


def _without_rollup(rates: DataFrame) -> DataFrame:
    return rates.where(~strip_unicode("country").eqNullSafe(F.lit(ROLLUP_COUNTRY)))


def stale_countries(rates: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Codes whose latest case week lags the newest case week by at least
    ``min_weeks`` whole weeks."""
    cases = rates.where(
        (F.col("indicator") == "cases") & F.col("country_code").isNotNull() & (F.col("country_code") != "")
    )
    newest = cases.select(F.max("date")).scalar()
    last = cases.groupBy("country_code").agg(F.max("date").alias("last_date"))
    behind = F.floor(F.datediff(newest, F.col("last_date")) / 7).cast("long")
    return last.withColumn("weeks_behind", behind).where(F.col("weeks_behind") >= min_weeks)


def continent_weekly_totals(rates: DataFrame) -> DataFrame:
    """Weekly count sums per (continent, indicator, date), with the number of
    distinct codes and rows; the roll-up is left out."""
    return _without_rollup(rates).groupBy("continent", "indicator", "date").agg(
        F.sum("weekly_count").alias("weekly_count"),
        F.countDistinct("country_code").alias("countries"),
        F.count(F.lit(1)).alias("rows"),
    )


def weekly_count_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of weekly counts per
    (continent, indicator); rank error at most n / ``accuracy``."""
    q = F.percentile_approx("weekly_count", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    g = _without_rollup(rates).groupBy("continent", "indicator").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return g.select(
        "continent", "indicator", "rows",
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
    )


def fill_profile(global_rows: DataFrame) -> DataFrame:
    """NULL, empty-text and zero counts for each of the 39 columns, in one
    aggregation pass, unpivoted to one row per column."""
    types = dict(global_rows.dtypes)
    aggs = []
    for c in GLOBAL_COLUMNS:
        t = types[c]
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__n"))
        empty = F.sum((F.col(c) == "").cast("long")) if t == "string" else F.lit(0).cast("long")
        aggs.append(F.coalesce(empty, F.lit(0).cast("long")).alias(f"{c}__e"))
        numeric = t in ("bigint", "int", "double", "float", "smallint", "tinyint") or t.startswith("decimal")
        zero = F.sum((F.col(c) == 0).cast("long")) if numeric else F.lit(0).cast("long")
        aggs.append(F.coalesce(zero, F.lit(0).cast("long")).alias(f"{c}__z"))
    wide = global_rows.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"{c}__n"), F.lit(0).cast("long")).alias("nulls"),
                 F.col(f"{c}__e").alias("empties"), F.col(f"{c}__z").alias("zeros"))
        for c in GLOBAL_COLUMNS
    ]
    return wide.select(F.inline(F.array(*entries)))


def unmatched_countries(rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stripped feed country names with no stripped attribute-file name
    (case-sensitive; NULL matches NULL), with their row counts."""
    names = rates.groupBy(strip_unicode("country").alias("country")).agg(F.count(F.lit(1)).alias("rows"))
    known = profiles.select(strip_unicode("country").alias("__k")).distinct()
    return names.join(known, names["country"].eqNullSafe(known["__k"]), "left_anti")


def missing_shapes(rates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Stripped rates codes (not NULL or '') with no shape of that iso_a3."""
    codes = (
        rates.select(strip_unicode("country_code").alias("country_code"))
        .where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    iso = shapes.select(F.col("iso_a3").alias("__iso")).distinct()
    return codes.join(iso, codes["country_code"] == iso["__iso"], "left_anti")


def join_fanout(rates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attribute names listed more than once and the extra global rows each
    creates: rates_rows * (profile_rows - 1)."""
    dup = (
        profiles.groupBy(strip_unicode("country").alias("country"))
        .agg(F.count(F.lit(1)).alias("profile_rows"))
        .where(F.col("profile_rows") >= 2)
    )
    counts = rates.groupBy(strip_unicode("country").alias("__name")).agg(F.count(F.lit(1)).alias("rates_rows"))
    j = dup.join(counts, dup["country"].eqNullSafe(counts["__name"]), "left")
    rr = F.coalesce(F.col("rates_rows"), F.lit(0).cast("long"))
    return j.select(
        "country", "profile_rows", rr.alias("rates_rows"), (rr * (F.col("profile_rows") - 1)).alias("extra_rows")
    )


# ---------------------------------------------------------------------------
# Reports over the current rates table stated in SQL (DuckDB dialect); each
# builds on the replay statement of the rates table.  The tests compare the
# plans above with them.

def _over_rates(body: str) -> str:
    from indicast.plans.rates import REPLAY_SQL

    return f"WITH r AS ({REPLAY_SQL})\n{body}"


_WS_SQL = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"

CONTINENT_WEEKLY_TOTALS_SQL = _over_rates(f"""
SELECT continent, indicator, date, CAST(sum(weekly_count) AS BIGINT) AS weekly_count,
       count(DISTINCT country_code) AS countries, count(*) AS rows
FROM r WHERE trim(country, {_WS_SQL}) IS DISTINCT FROM '{ROLLUP_COUNTRY}'
GROUP BY continent, indicator, date
""")

STALE_COUNTRIES_SQL = _over_rates("""
, c AS (SELECT * FROM r WHERE indicator = 'cases' AND country_code IS NOT NULL AND country_code <> '')
SELECT country_code, max(date) AS last_date,
       CAST(floor(((SELECT max(date) FROM c) - max(date)) / 7) AS BIGINT) AS weeks_behind
FROM c GROUP BY country_code
HAVING floor(((SELECT max(date) FROM c) - max(date)) / 7) >= 2
""")

UNMATCHED_COUNTRIES_SQL = _over_rates(f"""
SELECT trim(country, {_WS_SQL}) AS country, count(*) AS rows
FROM r
WHERE NOT EXISTS (SELECT 1 FROM country_profiles p
                  WHERE trim(p.country, {_WS_SQL}) IS NOT DISTINCT FROM trim(r.country, {_WS_SQL}))
GROUP BY 1
""")

MISSING_SHAPES_SQL = _over_rates(f"""
SELECT trim(country_code, {_WS_SQL}) AS country_code, count(*) AS rows
FROM r
WHERE trim(country_code, {_WS_SQL}) <> ''
  AND NOT EXISTS (SELECT 1 FROM country_shapes s WHERE s.iso_a3 = trim(r.country_code, {_WS_SQL}))
GROUP BY 1
""")

JOIN_FANOUT_SQL = _over_rates(f"""
, p AS (SELECT trim(country, {_WS_SQL}) AS country, count(*) AS profile_rows FROM country_profiles
        GROUP BY 1 HAVING count(*) >= 2),
n AS (SELECT trim(country, {_WS_SQL}) AS country, count(*) AS rates_rows FROM r GROUP BY 1)
SELECT p.country, p.profile_rows, coalesce(n.rates_rows, 0) AS rates_rows,
       coalesce(n.rates_rows, 0) * (p.profile_rows - 1) AS extra_rows
FROM p LEFT JOIN n ON p.country IS NOT DISTINCT FROM n.country
""")
