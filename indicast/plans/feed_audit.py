"""Audits of the weekly feed: per-delivery validation, format quarantine,
latest values per key, revision history and internal consistency checks.

These read the delivered records directly, at the feed's true grain
(country_code, year_week, indicator), without the loaders' fills and their
code-and-date deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.functions.weeks import is_valid_year_week, year_week_to_date
from indicast.operators.core import keep_first
from indicast.plans.rates import FULL_LOAD_SQL
from indicast.schemas import FEED_COLUMNS, ROLLUP_COUNTRY

FEED_KEY = ["country_code", "year_week", "indicator"]
COUNTRY_CODE_PATTERN = r"^[A-Z]{3}\z"


def _records_in_order(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    d = deliveries.select("delivery_id", "delivered_at")
    return records.where(is_valid_year_week("year_week")).join(d, "delivery_id")


def first_record_per_key_and_delivery(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """For each feed key and each delivery carrying it, the record with the
    smallest record_pos (keys compare exactly, NULL as a value)."""
    rows = _records_in_order(deliveries, records).repartition(*FEED_KEY)
    return keep_first(rows, ["delivery_id", *FEED_KEY], [F.col("record_pos").asc()])


def latest_by_key(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Latest delivered values per (country_code, year_week, indicator).

    The record of the latest delivery carrying the key (delivered_at, then
    delivery_id) and, within it, the smallest record_pos.  Counts stay double
    and NULLs stay; ``date`` is derived from the week label.
    """
    rows = _records_in_order(deliveries, records).repartition(*FEED_KEY)
    best = keep_first(
        rows,
        FEED_KEY,
        [F.col("delivered_at").desc(), F.col("delivery_id").desc(), F.col("record_pos").asc()],
    )
    return best.select("delivery_id", *FEED_COLUMNS, year_week_to_date("year_week").alias("date"))


def revisions(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Every delivery that changed a key's weekly_count from the previous
    delivery carrying that key.  NULL differs from any number; NULL to NULL
    is no change; a key's first delivery gives no row."""
    firsts = first_record_per_key_and_delivery(deliveries, records)
    w = Window.partitionBy(*FEED_KEY).orderBy("delivered_at", "delivery_id")
    with_prev = firsts.select(
        *FEED_KEY,
        "delivery_id",
        "weekly_count",
        F.lag(F.struct("delivery_id", "weekly_count")).over(w).alias("prev"),
    )
    return with_prev.where(
        F.col("prev").isNotNull() & ~F.col("prev.weekly_count").eqNullSafe(F.col("weekly_count"))
    ).select(
        *FEED_KEY,
        "delivery_id",
        F.col("prev.delivery_id").alias("previous_delivery_id"),
        F.col("prev.weekly_count").alias("previous_weekly_count"),
        "weekly_count",
    )


def cumulative_mismatch(latest: DataFrame) -> DataFrame:
    """Weeks whose cumulative_count is not the previous week's cumulative
    count plus this week's count, within each (country_code, indicator)."""
    w = Window.partitionBy("country_code", "indicator").orderBy("date")
    prev = latest.select(
        "country_code",
        "indicator",
        "date",
        "weekly_count",
        "cumulative_count",
        F.lag("cumulative_count").over(w).alias("previous_cumulative"),
        F.lag(F.lit(1)).over(w).alias("has_prev"),
    )
    return prev.where(
        F.col("has_prev").isNotNull()
        & F.col("previous_cumulative").isNotNull()
        & F.col("weekly_count").isNotNull()
        & F.col("cumulative_count").isNotNull()
        & (F.col("cumulative_count") != F.col("previous_cumulative") + F.col("weekly_count"))
    ).select(
        "country_code",
        "indicator",
        "date",
        "previous_cumulative",
        "weekly_count",
        "cumulative_count",
        (F.col("cumulative_count") - F.col("previous_cumulative") - F.col("weekly_count")).alias("difference"),
    )


def rate_14_day_check(latest: DataFrame) -> DataFrame:
    """Recompute the 14-day rate from this and the previous week's counts.

    The previous week is the latest earlier row of the same code and
    indicator at most 7 days back.  Cases are per 100,000 people, deaths per
    1,000,000.  ``agrees`` allows 1% of the reported rate plus 0.001.
    """
    rows = latest.where(F.col("indicator").isin("cases", "deaths"))
    w = Window.partitionBy("country_code", "indicator").orderBy("date")
    prev = F.lag(F.struct("date", "weekly_count")).over(w)
    rows = rows.withColumn("__prev", prev)
    has_prev = F.col("__prev").isNotNull() & (F.datediff(F.col("date"), F.col("__prev.date")) <= 7)
    scale = F.when(F.col("indicator") == "cases", F.lit(100_000.0)).otherwise(F.lit(1_000_000.0))
    recomputed = F.when(
        has_prev & (F.col("population") != 0),
        (F.col("weekly_count") + F.col("__prev.weekly_count")) / F.col("population") * scale,
    )
    rows = rows.withColumn("recomputed", recomputed)
    agrees = F.abs(F.col("recomputed") - F.col("rate_14_day")) <= F.abs(F.col("rate_14_day")) * 0.01 + 0.001
    return rows.select("country_code", "indicator", "date", "rate_14_day", "recomputed", agrees.alias("agrees"))


def validate_deliveries(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Each delivery against its manifest: records versus declared, malformed
    weeks, records repeating an earlier record of the same file, and whether
    an earlier delivery had the same file name."""
    copies = records.groupBy("delivery_id", *FEED_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~is_valid_year_week("year_week"), 1).otherwise(0)).alias("bad"),
    )
    per = copies.groupBy("delivery_id").agg(
        F.sum("n").alias("records"),
        F.sum("bad").alias("malformed_weeks"),
        F.sum(F.col("n") - 1).alias("repeated_records"),
    )
    w = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    d = deliveries.select(
        "delivery_id", "file_name", "declared_records",
        (F.row_number().over(w) > 1).alias("resent"),
    )
    out = d.join(per, "delivery_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "delivery_id",
        "file_name",
        F.coalesce(F.col("records"), zero).alias("records"),
        "declared_records",
        (F.coalesce(F.col("records"), zero) == F.col("declared_records")).alias("complete"),
        F.coalesce(F.col("malformed_weeks"), zero).alias("malformed_weeks"),
        F.coalesce(F.col("repeated_records"), zero).alias("repeated_records"),
        "resent",
    )


def _not_whole(c: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | (c != F.floor(c)))


def record_format_rules() -> dict[str, Column]:
    """What is wrong with a record's week, indicator or code: true when broken.
    The roll-up row may have a NULL code."""
    code = F.col("country_code")
    return {
        "bad_year_week": ~is_valid_year_week("year_week"),
        "bad_indicator": ~F.coalesce(F.col("indicator").isin("cases", "deaths"), F.lit(False)),
        "bad_code": F.when(code.isNull(), ~F.col("country").eqNullSafe(F.lit(ROLLUP_COUNTRY))).otherwise(
            ~code.rlike(COUNTRY_CODE_PATTERN)),
    }


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """One row per record and rule it breaks: bad_year_week, bad_indicator,
    bad_code, fractional_count, negative_count.  NULL counts break no count rule."""
    rules = record_format_rules() | {
        "fractional_count": _not_whole(F.col("weekly_count")) | _not_whole(F.col("cumulative_count")),
        "negative_count": F.coalesce(F.col("weekly_count") < 0, F.lit(False)) | F.coalesce(F.col("cumulative_count") < 0, F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]), lambda x: x.isNotNull()
    )
    return records.select("delivery_id", "record_pos", F.explode(reasons).alias("reason"))


def primary_key_violations(rates: DataFrame, keys=("country", "date", "indicator")) -> DataFrame:
    """Groups of the declared key holding more than one row or a NULL part."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return (
        rates.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("has_null", has_null)
        .where((F.col("rows") > 1) | F.col("has_null"))
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over tables registered under
# their own names; the tests compare the Spark plans above with them.

VALID_WEEK_SQL = "coalesce(regexp_full_match(year_week, '[0-9]{4}-[0-9]{2}'), false)"
WEEK_DATE_SQL = (
    "CAST(make_date(CAST(substr(year_week, 1, 4) AS INTEGER), 1, 1)"
    " + 7 * CAST(substr(year_week, 6, 2) AS INTEGER) AS DATE)"
)

LATEST_BY_KEY_SQL = f"""
SELECT delivery_id, country, country_code, continent, population, indicator, year_week, source, note,
       weekly_count, cumulative_count, rate_14_day, {WEEK_DATE_SQL} AS date
FROM (
  SELECT r.*, d.delivered_at,
         row_number() OVER (PARTITION BY r.country_code, r.year_week, r.indicator
                            ORDER BY d.delivered_at DESC, d.delivery_id DESC, r.record_pos ASC) AS rn
  FROM rate_records r JOIN feed_deliveries d ON r.delivery_id = d.delivery_id
  WHERE {VALID_WEEK_SQL}
) t
WHERE rn = 1
"""

REVISIONS_SQL = f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT r.*, d.delivered_at,
           row_number() OVER (PARTITION BY r.delivery_id, r.country_code, r.year_week, r.indicator
                              ORDER BY r.record_pos) AS rn
    FROM rate_records r JOIN feed_deliveries d ON r.delivery_id = d.delivery_id
    WHERE {VALID_WEEK_SQL}
  ) WHERE rn = 1
), seq AS (
  SELECT country_code, year_week, indicator, delivery_id, weekly_count,
         lag(delivery_id) OVER w AS previous_delivery_id,
         lag(weekly_count) OVER w AS previous_weekly_count,
         row_number() OVER w AS k
  FROM firsts
  WINDOW w AS (PARTITION BY country_code, year_week, indicator ORDER BY delivered_at, delivery_id)
)
SELECT country_code, year_week, indicator, delivery_id, previous_delivery_id, previous_weekly_count, weekly_count
FROM seq
WHERE k > 1 AND previous_weekly_count IS DISTINCT FROM weekly_count
"""

CUMULATIVE_MISMATCH_SQL = f"""
WITH l AS ({LATEST_BY_KEY_SQL}),
s AS (
  SELECT country_code, indicator, date, weekly_count, cumulative_count,
         lag(cumulative_count) OVER w AS previous_cumulative,
         row_number() OVER w AS k
  FROM l WINDOW w AS (PARTITION BY country_code, indicator ORDER BY date)
)
SELECT country_code, indicator, date, previous_cumulative, weekly_count, cumulative_count,
       cumulative_count - previous_cumulative - weekly_count AS difference
FROM s
WHERE k > 1 AND previous_cumulative IS NOT NULL AND weekly_count IS NOT NULL AND cumulative_count IS NOT NULL
  AND cumulative_count <> previous_cumulative + weekly_count
"""

RATE_14_DAY_CHECK_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_BY_KEY_SQL}) x WHERE indicator IN ('cases', 'deaths')),
s AS (
  SELECT *, lag(date) OVER w AS pdate, lag(weekly_count) OVER w AS pcount
  FROM l WINDOW w AS (PARTITION BY country_code, indicator ORDER BY date)
),
c AS (
  SELECT country_code, indicator, date, rate_14_day,
         CASE WHEN pdate IS NOT NULL AND date - pdate <= 7 AND population <> 0
              THEN (weekly_count + pcount) / population
                   * CASE WHEN indicator = 'cases' THEN 100000.0 ELSE 1000000.0 END END AS recomputed
  FROM s
)
SELECT country_code, indicator, date, rate_14_day, recomputed,
       abs(recomputed - rate_14_day) <= abs(rate_14_day) * 0.01 + 0.001 AS agrees
FROM c
"""

VALIDATE_DELIVERIES_SQL = f"""
WITH per AS (
  SELECT delivery_id, count(*) AS records,
         sum(CASE WHEN {VALID_WEEK_SQL} THEN 0 ELSE 1 END) AS malformed_weeks
  FROM rate_records GROUP BY delivery_id
), copies AS (
  SELECT delivery_id, sum(n - 1) AS repeated_records FROM (
    SELECT delivery_id, count(*) AS n FROM rate_records
    GROUP BY delivery_id, country, country_code, continent, population, indicator, year_week, source, note,
             weekly_count, cumulative_count, rate_14_day
  ) GROUP BY delivery_id
)
SELECT d.delivery_id, d.file_name, CAST(coalesce(p.records, 0) AS BIGINT) AS records, d.declared_records,
       coalesce(p.records, 0) = d.declared_records AS complete,
       CAST(coalesce(p.malformed_weeks, 0) AS BIGINT) AS malformed_weeks,
       CAST(coalesce(c.repeated_records, 0) AS BIGINT) AS repeated_records,
       EXISTS (SELECT 1 FROM feed_deliveries e WHERE e.file_name = d.file_name
               AND (e.delivered_at < d.delivered_at
                    OR (e.delivered_at = d.delivered_at AND e.delivery_id < d.delivery_id))) AS resent
FROM feed_deliveries d
LEFT JOIN per p ON p.delivery_id = d.delivery_id
LEFT JOIN copies c ON c.delivery_id = d.delivery_id
"""

QUARANTINE_REASONS_SQL = f"""
SELECT delivery_id, record_pos, 'bad_year_week' AS reason FROM rate_records WHERE NOT {VALID_WEEK_SQL}
UNION ALL
SELECT delivery_id, record_pos, 'bad_indicator' FROM rate_records
  WHERE indicator IS NULL OR indicator NOT IN ('cases', 'deaths')
UNION ALL
SELECT delivery_id, record_pos, 'bad_code' FROM rate_records
  WHERE (country_code IS NULL AND country IS DISTINCT FROM '{ROLLUP_COUNTRY}')
     OR (country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[A-Z]{{3}}'))
UNION ALL
SELECT delivery_id, record_pos, 'fractional_count' FROM rate_records
  WHERE weekly_count <> floor(weekly_count) OR cumulative_count <> floor(cumulative_count)
UNION ALL
SELECT delivery_id, record_pos, 'negative_count' FROM rate_records
  WHERE weekly_count < 0 OR cumulative_count < 0
"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH f AS ({FULL_LOAD_SQL})
SELECT country, date, indicator, count(*) AS rows,
       (country IS NULL OR date IS NULL OR indicator IS NULL) AS has_null
FROM f GROUP BY country, date, indicator
HAVING count(*) > 1 OR country IS NULL OR date IS NULL OR indicator IS NULL
"""
