"""Daily vaccination rows: country-and-day roll-ups and quality reports.

Vaccination rows are the largest input and one country prefix can hold a
large share of them.  Every roll-up here groups by a key that includes the
day (or by a derived key after a day-level pre-aggregation), so Spark's
map-side partial aggregation shrinks the hot prefix before any shuffle, and
the code-map lookup joins the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicast.functions.dates import parse_iso_date
from indicast.functions.text import location_level, location_prefix, strip_unicode
from indicast.schemas import VACCINATION_COLUMNS, VACCINATION_MEASURES

NOT_FOUND = "not found"
NEW_MEASURES = [m for m in VACCINATION_MEASURES if m.startswith("new_")]


def _sums(measures=VACCINATION_MEASURES):
    return [F.coalesce(F.sum(m), F.lit(0).cast("long")).alias(m) for m in measures]


def convert_codes(df: DataFrame, code_map: DataFrame, prefix_col: str = "prefix") -> DataFrame:
    """Add ``country_code``: the iso3 whose iso2 equals the prefix exactly,
    else ``'not found'``; surrounding white space removed.  The code map is a
    fixed-size lookup."""
    cm = code_map.select(F.col("iso2").alias("__iso2"), F.col("iso3").alias("__iso3"))
    joined = df.join(cm, F.col(prefix_col) == F.col("__iso2"), "left")
    code = strip_unicode(F.coalesce(F.col("__iso3"), F.lit(NOT_FOUND)))
    return joined.withColumn("country_code", code).drop("__iso2", "__iso3")


def with_valid_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vdate", parse_iso_date("date"))


def measures_by_prefix(rows: DataFrame) -> DataFrame:
    """``date, prefix`` and the six measures of each row with a valid date."""
    v = with_valid_date(rows).where(F.col("vdate").isNotNull())
    return v.select(F.col("vdate").alias("date"), location_prefix("location_key").alias("prefix"), *VACCINATION_MEASURES)


def rollup_by_prefix(rows: DataFrame) -> DataFrame:
    """Sum the six measures per (valid date, prefix), all levels together."""
    return measures_by_prefix(rows).groupBy("date", "prefix").agg(*_sums())


def prepare(rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """One row per (date, prefix) with the six measures summed over every
    location level and exact repeats (0 when all NULL), and the prefix turned
    into an ISO3 code or ``'not found'``.  Invalid dates are dropped."""
    agg = rollup_by_prefix(rows)
    return convert_codes(agg, code_map).select("date", "country_code", *VACCINATION_MEASURES)


def national(rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """As :func:`prepare` but from national rows only (keys without ``_``)."""
    v = with_valid_date(rows).where(
        F.col("vdate").isNotNull() & F.col("location_key").isNotNull() & ~F.col("location_key").contains("_")
    )
    agg = v.groupBy(F.col("vdate").alias("date"), F.col("location_key").alias("prefix")).agg(*_sums())
    return convert_codes(agg, code_map).select("date", "country_code", *VACCINATION_MEASURES)


def quality(rows: DataFrame) -> DataFrame:
    """Data-quality profile per prefix: rows, bad dates, exact repeats,
    conflicting (key, date) pairs, negative new counts, falling totals.

    Whole rows are shuffled once, by location and date: repeats and conflicts both
    show within such a group.  Only one short row a group then meets the other dates
    of its location.
    """
    negative = F.lit(False)
    for m in NEW_MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    distinct_rows = rows.select(*VACCINATION_COLUMNS).repartition("location_key", "date").groupBy(*VACCINATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    # a valid date has one spelling, so equal texts are equal dates
    pairs = with_valid_date(distinct_rows.groupBy("location_key", "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(negative, F.col("n")).otherwise(0)).alias("negative_new"),
        F.min("cumulative_persons_vaccinated").alias("lo"),
        F.max("cumulative_persons_vaccinated").alias("hi"),
    )).drop("date")
    valid = F.col("vdate").isNotNull()
    w = Window.partitionBy("location_key").orderBy("vdate").rowsBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("earlier_hi", F.max(F.when(valid, F.col("hi"))).over(w))
    count = lambda condition: F.sum(F.when(condition, 1).otherwise(0)).cast("long")
    return pairs.groupBy(location_prefix("location_key").alias("prefix")).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(valid, 0).otherwise(F.col("rows"))).alias("bad_dates"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        count(valid & (F.col("distinct_rows") >= 2)).alias("conflicting_keys"),
        F.sum("negative_new").alias("negative_new"),
        count(valid & (F.col("lo") < F.col("earlier_hi"))).alias("cumulative_drops"),
    )


def level_overcount(rows: DataFrame) -> DataFrame:
    """Per (date, prefix) reporting at two or more levels: how many levels,
    the national new_persons_vaccinated and the all-level sum."""
    v = with_valid_date(rows).where(F.col("vdate").isNotNull())
    v = v.select(
        F.col("vdate").alias("date"),
        location_prefix("location_key").alias("prefix"),
        location_level("location_key").alias("level"),
        "new_persons_vaccinated",
    )
    has = [F.max(F.when(F.col("level") == lvl, 1).otherwise(0)) for lvl in (0, 1, 2)]
    agg = v.groupBy("date", "prefix").agg(
        (has[0] + has[1] + has[2]).cast("long").alias("levels"),
        F.sum(F.when(F.col("level") == 0, F.col("new_persons_vaccinated"))).alias("national"),
        F.coalesce(F.sum("new_persons_vaccinated"), F.lit(0).cast("long")).alias("all_levels"),
    )
    return agg.where(F.col("levels") >= 2)


def distinct_locations(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL location keys per prefix, counted exactly, and the
    row count.  Rows are first reduced to one per location."""
    per_key = rows.groupBy(location_prefix("location_key").alias("prefix"), "location_key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("prefix").agg(
        F.count("location_key").cast("double").alias("distinct_locations"), F.sum("n").alias("rows"))


def unmapped_prefixes(rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """Prefixes (NULL included) with no exact iso2 entry in the code map."""
    per_key = rows.groupBy(location_prefix("location_key").alias("prefix"), "location_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_prefix = per_key.groupBy("prefix").agg(
        F.sum("n").alias("rows"), F.count("location_key").alias("locations")
    )
    cm = code_map.select(F.col("iso2"))
    return per_prefix.join(cm, F.col("prefix") == F.col("iso2"), "left_anti").select(
        "prefix", F.col("rows").cast("long"), F.col("locations").cast("long")
    )


def weekly_totals(weeks: DataFrame, prepared: DataFrame) -> DataFrame:
    """New vaccinations in the seven days ending on each (country_code, date).

    The range condition is turned into an equi-join: each week row is
    expanded to its seven days, joined on (country_code, day), and summed
    back, so the work is at most 7 rows per week and no pair explosion.
    ``days_reported`` counts the distinct days with vaccination rows.
    """
    v = (
        prepared.where(F.col("country_code") != F.lit(NOT_FOUND))
        .groupBy("country_code", F.col("date").alias("day"))
        .agg(*[F.sum(m).alias(m) for m in NEW_MEASURES], F.lit(1).alias("__hit"))
    )
    days = weeks.select(
        "country_code", "date", F.explode(F.sequence(F.date_sub("date", 6), F.col("date"))).alias("day")
    )
    j = days.join(v, ["country_code", "day"], "left")
    zero = F.lit(0).cast("long")
    return j.groupBy("country_code", "date").agg(
        *[F.coalesce(F.sum(m), zero).alias(m) for m in NEW_MEASURES],
        F.count("__hit").alias("days_reported"),
    )


def coverage_latest(rows: DataFrame, code_map: DataFrame, rates: DataFrame) -> DataFrame:
    """Latest fully-vaccinated share of population per national location.

    The latest valid date with a non-NULL cumulative fully-vaccinated count,
    the largest such count on that date, and the largest feed population on
    the latest rates date of the matching ISO3 code."""
    v = with_valid_date(rows).where(
        F.col("vdate").isNotNull()
        & F.col("location_key").isNotNull()
        & ~F.col("location_key").contains("_")
        & F.col("cumulative_persons_fully_vaccinated").isNotNull()
    )
    latest = v.groupBy("location_key").agg(
        F.max(F.struct(F.col("vdate").alias("d"), F.col("cumulative_persons_fully_vaccinated").alias("v"))).alias("m")
    )
    cm = code_map.select(F.col("iso2").alias("location_key"), F.col("iso3").alias("country_code"))
    latest = latest.join(cm, "location_key")
    pop = rates.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.max(F.struct(F.col("date").alias("d"), F.col("population").alias("p"))).alias("pm")
    )
    out = latest.join(pop, "country_code", "left")
    population = F.col("pm.p")
    fully = F.col("m.v")
    return out.select(
        "location_key",
        "country_code",
        F.col("m.d").alias("latest_date"),
        fully.alias("fully_vaccinated"),
        population.alias("population"),
        F.when(population.isNotNull() & (population != 0), fully * 100.0 / population).alias("coverage"),
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the tables registered
# under their own names; the tests compare the plans above with them.

VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)
PREFIX_SQL = "split_part(location_key, '_', 1)"
_SUMS_SQL = ",\n  ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in VACCINATION_MEASURES)
_MEASURES_SQL = ", ".join(VACCINATION_MEASURES)

PREPARE_SQL = f"""
WITH v AS (
  SELECT {VALID_DATE_SQL} AS vdate, CASE WHEN location_key IS NULL THEN NULL ELSE {PREFIX_SQL} END AS prefix,
         {_MEASURES_SQL}
  FROM vaccination_rows
), g AS (
  SELECT vdate AS date, prefix,
  {_SUMS_SQL}
  FROM v WHERE vdate IS NOT NULL GROUP BY vdate, prefix
)
SELECT g.date, trim(coalesce(c.iso3, 'not found')) AS country_code, {", ".join("g." + m for m in VACCINATION_MEASURES)}
FROM g LEFT JOIN code_map c ON c.iso2 = g.prefix
"""

NATIONAL_SQL = f"""
WITH g AS (
  SELECT {VALID_DATE_SQL} AS date, location_key AS prefix,
  {_SUMS_SQL}
  FROM vaccination_rows
  WHERE location_key IS NOT NULL AND position('_' IN location_key) = 0 AND ({VALID_DATE_SQL}) IS NOT NULL
  GROUP BY 1, 2
)
SELECT g.date, trim(coalesce(c.iso3, 'not found')) AS country_code, {", ".join("g." + m for m in VACCINATION_MEASURES)}
FROM g LEFT JOIN code_map c ON c.iso2 = g.prefix
"""

LEVEL_OVERCOUNT_SQL = f"""
WITH v AS (
  SELECT {VALID_DATE_SQL} AS date, {PREFIX_SQL} AS prefix,
         CASE WHEN location_key IS NULL THEN NULL
              ELSE least(length(location_key) - length(replace(location_key, '_', '')), 2) END AS level,
         new_persons_vaccinated
  FROM vaccination_rows
)
SELECT date, prefix, CAST(count(DISTINCT level) AS BIGINT) AS levels,
       CAST(sum(CASE WHEN level = 0 THEN new_persons_vaccinated END) AS BIGINT) AS national,
       CAST(coalesce(sum(new_persons_vaccinated), 0) AS BIGINT) AS all_levels
FROM v WHERE date IS NOT NULL
GROUP BY date, prefix
HAVING count(DISTINCT level) >= 2
"""

UNMAPPED_SQL = f"""
SELECT {PREFIX_SQL} AS prefix, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT location_key) AS BIGINT) AS locations
FROM vaccination_rows
WHERE NOT EXISTS (SELECT 1 FROM code_map c WHERE c.iso2 = {PREFIX_SQL})
GROUP BY 1
"""

QUALITY_SQL = f"""
WITH v AS (
  SELECT *, {VALID_DATE_SQL} AS vdate, {PREFIX_SQL} AS prefix FROM vaccination_rows
), dr AS (
  SELECT prefix, vdate, location_key, count(*) AS n,
         max(CASE WHEN new_persons_vaccinated < 0 OR new_persons_fully_vaccinated < 0
                    OR new_vaccine_doses_administered < 0 THEN 1 ELSE 0 END) AS neg,
         any_value(cumulative_persons_vaccinated) AS cpv
  FROM v
  GROUP BY prefix, vdate, date, location_key, {_MEASURES_SQL}
), pairs AS (
  SELECT prefix, location_key, vdate, count(*) AS distinct_rows, min(cpv) AS lo, max(cpv) AS hi
  FROM dr WHERE vdate IS NOT NULL GROUP BY prefix, location_key, vdate
), runs AS (
  SELECT *, max(hi) OVER (PARTITION BY location_key ORDER BY vdate
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_hi
  FROM pairs
)
SELECT p.prefix, p.rows, p.bad_dates, p.exact_repeats,
       CAST(coalesce(q.conflicting_keys, 0) AS BIGINT) AS conflicting_keys, p.negative_new,
       CAST(coalesce(q.cumulative_drops, 0) AS BIGINT) AS cumulative_drops
FROM (
  SELECT prefix, CAST(sum(n) AS BIGINT) AS rows,
         CAST(sum(CASE WHEN vdate IS NULL THEN n ELSE 0 END) AS BIGINT) AS bad_dates,
         CAST(sum(n - 1) AS BIGINT) AS exact_repeats, CAST(sum(n * neg) AS BIGINT) AS negative_new
  FROM dr GROUP BY prefix
) p
LEFT JOIN (
  SELECT prefix, sum(CASE WHEN distinct_rows >= 2 THEN 1 ELSE 0 END) AS conflicting_keys,
         sum(CASE WHEN lo < earlier_hi THEN 1 ELSE 0 END) AS cumulative_drops
  FROM runs GROUP BY prefix
) q ON p.prefix IS NOT DISTINCT FROM q.prefix
"""


def _weekly_totals_sql() -> str:
    from indicast.plans.rates import REPLAY_SQL

    news = [m for m in VACCINATION_MEASURES if m.startswith("new_")]
    sums = ", ".join(f"CAST(coalesce(sum(v.{m}), 0) AS BIGINT) AS {m}" for m in news)
    return f"""
WITH r AS ({REPLAY_SQL}),
w AS (SELECT DISTINCT country_code, date FROM r WHERE country_code IS NOT NULL AND country_code <> ''),
p AS (SELECT * FROM ({PREPARE_SQL}) x WHERE country_code <> 'not found')
SELECT w.country_code, w.date, {sums}, count(DISTINCT v.date) AS days_reported
FROM w LEFT JOIN p v ON v.country_code = w.country_code AND v.date BETWEEN w.date - 6 AND w.date
GROUP BY w.country_code, w.date
"""


WEEKLY_TOTALS_SQL = _weekly_totals_sql()


def _coverage_sql() -> str:
    from indicast.plans.rates import REPLAY_SQL

    return f"""
WITH r AS ({REPLAY_SQL}),
v AS (
  SELECT location_key, {VALID_DATE_SQL} AS vdate, cumulative_persons_fully_vaccinated AS f
  FROM vaccination_rows
  WHERE location_key IS NOT NULL AND position('_' IN location_key) = 0
    AND cumulative_persons_fully_vaccinated IS NOT NULL
),
v2 AS (SELECT * FROM v WHERE vdate IS NOT NULL),
last AS (SELECT location_key, max(vdate) AS latest_date FROM v2 GROUP BY location_key),
val AS (SELECT l.location_key, l.latest_date, max(v2.f) AS fully_vaccinated
        FROM last l JOIN v2 ON v2.location_key = l.location_key AND v2.vdate = l.latest_date
        GROUP BY l.location_key, l.latest_date),
rl AS (SELECT country_code, max(date) AS d FROM r WHERE country_code IS NOT NULL GROUP BY country_code),
pop AS (SELECT r.country_code, max(r.population) AS population
        FROM r JOIN rl ON r.country_code = rl.country_code AND r.date = rl.d GROUP BY r.country_code)
SELECT val.location_key, c.iso3 AS country_code, val.latest_date, val.fully_vaccinated, pop.population,
       CASE WHEN pop.population IS NULL OR pop.population = 0 THEN NULL
            ELSE 100.0 * val.fully_vaccinated / pop.population END AS coverage
FROM val JOIN code_map c ON c.iso2 = val.location_key
LEFT JOIN pop ON pop.country_code = c.iso3
"""


COVERAGE_LATEST_SQL = _coverage_sql()
