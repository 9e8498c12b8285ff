"""The rates table: loading feed deliveries and keeping the table current.

A feed delivery is one JSON file of weekly records.  The one ``full``
delivery replaces the table; every ``daily`` delivery is cleaned, reduced to
its first record per (country_code, date) and upserted on
(country_code, date, indicator).

Replaying N deliveries one by one would run N jobs, each rewriting the whole
table.  Because an upsert overwrites every column of a matching key and never
deletes, the end state has a closed form that Spark computes in one pass:

* only deliveries from the last ``full`` one onwards matter (a full load
  throws earlier state away);
* within each delivery keep the first record per dedup key by position;
* per table key, the surviving record of the latest delivery wins.

Both steps are windows whose partition keys contain (country_code, date), so
one hash shuffle on those two columns serves them both.  Rows per key are
bounded by the number of deliveries carrying that week, not by table size.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicast.functions.weeks import is_valid_year_week, year_week_to_date
from indicast.operators.core import keep_first, upsert
from indicast.schemas import FEED_COLUMNS, RATES_COLUMNS, RATES_KEY

DELIVERY_COLUMNS = ["delivery_id", "kind", "delivered_at"]
STORED_COLUMNS = [*RATES_COLUMNS, "delivery_id"]
DEFAULT_DEDUP_KEYS = ("country_code", "date")
_TEXT_FILLED_DAILY = ["country", "country_code", "continent", "indicator", "year_week", "source"]


def delivery_order(prefix: str = "") -> Column:
    """Arrival order of deliveries: delivered_at, then delivery_id."""
    return F.struct(F.col(f"{prefix}delivered_at").alias("t"), F.col(f"{prefix}delivery_id").alias("i"))


def _as_ntz(ts) -> Column:
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts)
    return F.lit(ts).cast("timestamp_ntz")


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def clean_records(records: DataFrame, normalize_full_keys: bool = False) -> DataFrame:
    """Derive ``date`` and apply the fill and truncation rules of each kind.

    ``records`` carries the feed fields plus ``kind``.  Records with a NULL or
    malformed ``year_week`` are removed (see :func:`malformed_week_records`).

    * both kinds: NULL weekly and cumulative counts become 0, then both are
      truncated toward zero to long (20.9 -> 20, -0.5 -> 0);
    * daily: NULL text keys become ``''``, NULL population and rate become 0;
      ``note`` stays NULL;
    * full: everything else keeps its NULLs, unless ``normalize_full_keys``
      also turns a NULL country_code into ``''``.
    """
    daily = F.col("kind") != F.lit("full")
    out = []
    for name in FEED_COLUMNS:
        c = F.col(name)
        if name in ("weekly_count", "cumulative_count"):
            e = F.when(_missing(c), F.lit(0.0)).otherwise(c).cast("long")
        elif name == "rate_14_day":
            e = F.when(daily & _missing(c), F.lit(0.0)).otherwise(c)
        elif name == "population":
            e = F.when(daily, F.coalesce(c, F.lit(0).cast("long"))).otherwise(c)
        elif name == "country_code" and normalize_full_keys:
            e = F.coalesce(c, F.lit(""))
        elif name in _TEXT_FILLED_DAILY:
            e = F.when(daily, F.coalesce(c, F.lit(""))).otherwise(c)
        else:
            e = c
        out.append(e.alias(name))
    extra = [c for c in records.columns if c not in FEED_COLUMNS]
    return (
        records.where(is_valid_year_week("year_week"))
        .select(*extra, *out)
        .withColumn("date", year_week_to_date("year_week"))
    )


def malformed_week_records(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded: ``year_week`` NULL or not ``YYYY-WW``."""
    return records.where(~is_valid_year_week("year_week"))


def first_per_delivery(cleaned: DataFrame, dedup_keys: Sequence[str] = DEFAULT_DEDUP_KEYS) -> DataFrame:
    """Keep each delivery's first record (smallest record_pos) per dedup key;
    NULL keys are equal and case and spaces are significant."""
    return keep_first(cleaned, ["delivery_id", *dedup_keys], [F.col("record_pos").asc()])


def effective_deliveries(deliveries: DataFrame, as_of=None) -> DataFrame:
    """Deliveries whose effect survives: the last ``full`` one and all later.

    With ``as_of`` only deliveries that had arrived by then exist.  The last
    full delivery is found with a scalar subquery, evaluated once.
    """
    d = deliveries.select(*DELIVERY_COLUMNS)
    if as_of is not None:
        d = d.where(F.col("delivered_at") <= _as_ntz(as_of))
    last_full = d.where(F.col("kind") == "full").select(F.max(delivery_order())).scalar()
    return d.where(last_full.isNull() | (delivery_order() >= last_full))


def _with_delivery(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    # The delivery manifest grows with the number of files, not records; it
    # is broadcast only when provably small, else Spark shuffles both sides.
    return records.join(deliveries.select(*DELIVERY_COLUMNS), "delivery_id")


def delivered_rows(deliveries: DataFrame, records: DataFrame, dedup_keys: Sequence[str] = DEFAULT_DEDUP_KEYS,
                   normalize_full_keys: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """What each delivery would store, with its ``delivered_at`` as ``updated_at``;
    ``keep`` names further columns of the records."""
    rows = clean_records(_with_delivery(records, deliveries), normalize_full_keys).repartition("country_code", "date")
    return first_per_delivery(rows, dedup_keys).withColumn("updated_at", F.col("delivered_at")).select(*STORED_COLUMNS, *keep)


def _latest(rows: DataFrame) -> DataFrame:
    return keep_first(rows, RATES_KEY, [F.col("updated_at").desc(), F.col("delivery_id").desc_nulls_last()])


def replay(
    deliveries: DataFrame,
    records: DataFrame,
    *,
    dedup_keys: Sequence[str] = DEFAULT_DEDUP_KEYS,
    normalize_full_keys: bool = False,
    as_of=None,
) -> DataFrame:
    """The rates table after applying deliveries in arrival order.

    Equals loading each delivery in turn (full -> replace, daily -> upsert
    with that delivery's ``delivered_at`` as ``updated_at``).  Keys compare
    exactly: a NULL code from the full file and a ``''`` code from daily files
    are different keys.
    """
    rows = delivered_rows(effective_deliveries(deliveries, as_of), records, dedup_keys, normalize_full_keys)
    return _latest(rows).select(*RATES_COLUMNS)


def apply_deliveries(
    stored: DataFrame,
    last_full: tuple[_dt.datetime, int | None] | None,
    deliveries: DataFrame,
    records: DataFrame,
    *,
    dedup_keys: Sequence[str] = DEFAULT_DEDUP_KEYS,
    normalize_full_keys: bool = False,
) -> DataFrame:
    """``stored`` after more deliveries, which may be older than those applied.

    ``stored`` has each row's ``delivery_id``; ``last_full`` is the order of the
    latest full load among all deliveries, these included.  What was delivered
    before it is gone, and per key the latest delivery wins, so the result is
    that of a replay of all deliveries however they are grouped.  A stored row
    without a ``delivery_id`` is ordered by its ``updated_at`` alone.
    """
    rows = stored.select(*STORED_COLUMNS).unionByName(
        delivered_rows(deliveries.select(*DELIVERY_COLUMNS), records, dedup_keys, normalize_full_keys))
    if last_full is not None:
        at, delivery = _as_ntz(last_full[0]), F.lit(last_full[1]).cast("long")
        rows = rows.where((F.col("updated_at") > at) | (
            (F.col("updated_at") == at) & F.coalesce(F.col("delivery_id") >= delivery, F.lit(True))))
    return _latest(rows)


def _pick_delivery(deliveries: DataFrame, kind: str, delivery_id: int | None) -> DataFrame:
    d = deliveries.select(*DELIVERY_COLUMNS)
    if delivery_id is not None:
        return d.where(F.col("delivery_id") == F.lit(delivery_id))
    first = d.where(F.col("kind") == kind).select(F.min(delivery_order())).scalar()
    return d.where(delivery_order() == first)


def load_full(deliveries: DataFrame, records: DataFrame, delivery_id: int | None = None,
              now=None, normalize_keys: bool = False) -> DataFrame:
    """Rates table from one full delivery (default: the earliest full one).

    Derives the week date, fills NULL counts with 0, truncates them, and keeps
    the first record per (country_code, date) whatever its indicator.
    ``updated_at`` is ``now`` (default: the delivery's ``delivered_at``).
    Empty when there is no such delivery.
    """
    chosen = _pick_delivery(deliveries, "full", delivery_id).withColumn("kind", F.lit("full"))
    rows = clean_records(_with_delivery(records, chosen), normalize_keys)
    rows = first_per_delivery(rows, DEFAULT_DEDUP_KEYS)
    stamp = F.col("delivered_at") if now is None else _as_ntz(now)
    return rows.withColumn("updated_at", stamp).select(*RATES_COLUMNS)


def daily_batch(deliveries: DataFrame, records: DataFrame, delivery_id: int | None = None,
                now=None, dedup_keys: Sequence[str] = DEFAULT_DEDUP_KEYS) -> DataFrame:
    """One daily delivery cleaned, filled and reduced to its first records."""
    chosen = _pick_delivery(deliveries, "daily", delivery_id).withColumn("kind", F.lit("daily"))
    rows = clean_records(_with_delivery(records, chosen))
    rows = first_per_delivery(rows, dedup_keys)
    stamp = F.col("delivered_at") if now is None else _as_ntz(now)
    return rows.withColumn("updated_at", stamp).select(*RATES_COLUMNS)


def apply_daily(target: DataFrame, deliveries: DataFrame, records: DataFrame,
                delivery_id: int | None = None, now=None) -> DataFrame:
    """Upsert one daily delivery into ``target`` on (country_code, date,
    indicator) by plain equality: matching rows are replaced in every column,
    new keys added, nothing deleted."""
    batch = daily_batch(deliveries, records, delivery_id, now)
    return upsert(target.select(*RATES_COLUMNS), batch, RATES_KEY, null_safe=False)


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def delivery_epochs(deliveries: DataFrame) -> DataFrame:
    """Per delivery, the order of the last full delivery at or before it
    (``epoch``) and the time of the next one (``replaced_at``).

    Full extracts are rare (typically one), so each delivery carries the list
    of them.
    """
    d = deliveries.select(*DELIVERY_COLUMNS)
    fulls = F.coalesce(d.where(F.col("kind") == "full").select(F.collect_set(delivery_order())).scalar(), F.array())
    with_fulls = d.withColumn("__fulls", fulls)
    return with_fulls.select(
        "delivery_id",
        F.array_max(F.filter("__fulls", lambda full: full <= delivery_order())).alias("epoch"),
        F.array_min(F.filter("__fulls", lambda full: full > delivery_order()))["t"].alias("replaced_at"),
    )


def change_counts(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Audit of each delivery as replayed in arrival order.

    records = quarantined + deduplicated + inserted + updated + unchanged, where
    quarantined records have a malformed week, deduplicated ones lost the
    first-per-(country_code, date) rule, and the rest are compared with the
    table state just before the delivery (every row of a full load counts as
    inserted).  ``updated_at`` is ignored when comparing.
    """
    d = deliveries.select(*DELIVERY_COLUMNS)
    epochs = delivery_epochs(deliveries)
    joined = _with_delivery(records, d)
    per_delivery = records.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(~is_valid_year_week("year_week"), 1).otherwise(0)).alias("quarantined"),
    )
    cleaned = clean_records(joined).repartition("country_code", "date")
    survivors = first_per_delivery(cleaned, DEFAULT_DEDUP_KEYS)
    survivors = survivors.join(epochs, "delivery_id")
    compared = [c for c in RATES_COLUMNS if c != "updated_at"]
    w = Window.partitionBy(*RATES_KEY).orderBy(F.col("delivered_at"), F.col("delivery_id"))
    prev = F.lag(F.struct(F.col("epoch").alias("epoch"), F.struct(*compared).alias("v"))).over(w)
    marked = survivors.withColumn("__prev", prev).select(
        "delivery_id",
        "kind",
        F.when(
            (F.col("kind") == "full")
            | F.col("__prev").isNull()
            | ~F.col("__prev.epoch").eqNullSafe(F.col("epoch")),
            "inserted",
        )
        .when(F.col("__prev.v").eqNullSafe(F.struct(*compared)), "unchanged")
        .otherwise("updated")
        .alias("outcome"),
    )
    outcomes = marked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.when(F.col("outcome") == "inserted", 1).otherwise(0)).alias("inserted"),
        F.sum(F.when(F.col("outcome") == "updated", 1).otherwise(0)).alias("updated"),
        F.sum(F.when(F.col("outcome") == "unchanged", 1).otherwise(0)).alias("unchanged"),
    )
    return (
        d.select("delivery_id")
        .join(per_delivery, "delivery_id", "left")
        .join(outcomes, "delivery_id", "left")
        .select(
            "delivery_id",
            _zero_if_null("records").alias("records"),
            _zero_if_null("quarantined").alias("quarantined"),
            (_zero_if_null("records") - _zero_if_null("quarantined") - _zero_if_null("kept")).alias("deduplicated"),
            _zero_if_null("inserted").alias("inserted"),
            _zero_if_null("updated").alias("updated"),
            _zero_if_null("unchanged").alias("unchanged"),
        )
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the tables registered
# under their own names.  ``{deliveries}`` filters the delivery list (for
# as-of rebuilds) and ``{dedup}`` lists the first-record keys.

_VALID_WEEK = "coalesce(regexp_full_match(r.year_week, '[0-9]{{4}}-[0-9]{{2}}'), false)"
_WEEK_DATE = (
    "CAST(make_date(CAST(substr(r.year_week, 1, 4) AS INTEGER), 1, 1)"
    " + 7 * CAST(substr(r.year_week, 6, 2) AS INTEGER) AS DATE)"
)
_COUNT = "CAST(trunc(CASE WHEN isnan(coalesce({c}, 0)) THEN 0 ELSE coalesce({c}, 0) END) AS BIGINT)"

_REPLAY_TEMPLATE = f"""
WITH d AS (SELECT delivery_id, kind, delivered_at FROM feed_deliveries WHERE {{deliveries}}),
lf AS (SELECT delivered_at AS t, delivery_id AS i FROM d WHERE kind = 'full'
       ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1),
eff AS (SELECT d.* FROM d WHERE NOT EXISTS (SELECT 1 FROM lf)
        OR d.delivered_at > (SELECT t FROM lf)
        OR (d.delivered_at = (SELECT t FROM lf) AND d.delivery_id >= (SELECT i FROM lf))),
c AS (
  SELECT r.delivery_id, r.record_pos, e.delivered_at,
    CASE WHEN e.kind = 'full' THEN r.country ELSE coalesce(r.country, '') END AS country,
    CASE WHEN e.kind = 'full' THEN {{full_code}} ELSE coalesce(r.country_code, '') END AS country_code,
    CASE WHEN e.kind = 'full' THEN r.continent ELSE coalesce(r.continent, '') END AS continent,
    CASE WHEN e.kind = 'full' THEN r.population ELSE coalesce(r.population, 0) END AS population,
    CASE WHEN e.kind = 'full' THEN r.indicator ELSE coalesce(r.indicator, '') END AS indicator,
    r.year_week,
    CASE WHEN e.kind = 'full' THEN r.source ELSE coalesce(r.source, '') END AS source,
    r.note,
    {_COUNT.format(c="r.weekly_count")} AS weekly_count,
    {_COUNT.format(c="r.cumulative_count")} AS cumulative_count,
    CASE WHEN e.kind = 'full' THEN r.rate_14_day ELSE coalesce(r.rate_14_day, 0.0) END AS rate_14_day,
    {_WEEK_DATE} AS date
  FROM rate_records r JOIN eff e ON r.delivery_id = e.delivery_id
  WHERE {_VALID_WEEK}
),
firsts AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY delivery_id, {{dedup}} ORDER BY record_pos) AS rn
                 FROM c) WHERE rn = 1
),
latest AS (
  SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY country_code, date, indicator
                                                ORDER BY delivered_at DESC, delivery_id DESC) AS rk
                 FROM firsts f) WHERE rk = 1
)
SELECT country, country_code, continent, population, indicator, year_week, source, note,
       weekly_count, cumulative_count, rate_14_day, date, delivered_at AS updated_at
FROM latest
"""


def replay_sql(as_of: str | None = None, dedup_keys: Sequence[str] = DEFAULT_DEDUP_KEYS,
               normalize_full_keys: bool = False) -> str:
    """SQL statement of :func:`replay` for the given options."""
    deliveries = "TRUE" if as_of is None else f"delivered_at <= TIMESTAMP '{as_of}'"
    full_code = "coalesce(r.country_code, '')" if normalize_full_keys else "r.country_code"
    return _REPLAY_TEMPLATE.format(deliveries=deliveries, dedup=", ".join(dedup_keys), full_code=full_code)


REPLAY_SQL = replay_sql()
REPLAY_AS_OF_2022_SQL = replay_sql(as_of="2022-01-01 00:00:00")
REPLAY_BY_INDICATOR_SQL = replay_sql(dedup_keys=("country_code", "date", "indicator"))
REPLAY_NORMALIZED_KEYS_SQL = replay_sql(normalize_full_keys=True)

FULL_LOAD_SQL = f"""
WITH e AS (SELECT delivery_id, 'full' AS kind, delivered_at FROM feed_deliveries WHERE kind = 'full'
           ORDER BY delivered_at, delivery_id LIMIT 1),
c AS (
  SELECT r.record_pos, e.delivered_at, r.country, r.country_code, r.continent, r.population, r.indicator,
         r.year_week, r.source, r.note,
         {_COUNT.format(c="r.weekly_count")} AS weekly_count,
         {_COUNT.format(c="r.cumulative_count")} AS cumulative_count,
         r.rate_14_day, {_WEEK_DATE} AS date
  FROM rate_records r JOIN e ON r.delivery_id = e.delivery_id
  WHERE {_VALID_WEEK}
)
SELECT country, country_code, continent, population, indicator, year_week, source, note,
       weekly_count, cumulative_count, rate_14_day, date, delivered_at AS updated_at
FROM (SELECT c.*, row_number() OVER (PARTITION BY country_code, date ORDER BY record_pos) AS rn FROM c)
WHERE rn = 1
""".replace("{{", "{").replace("}}", "}")
