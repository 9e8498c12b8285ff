"""Core operators.

All are lazy ``DataFrame -> DataFrame`` functions.  Keys, fill values and
orderings are arguments so the operators work on any table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) per column.

    Unlike ``na.fill`` this keeps a column's type when the fill value's type
    differs (an integer 0 into a double column gives 0.0).
    """
    types = dict(df.dtypes)
    exprs = []
    for name in df.columns:
        if name not in values:
            exprs.append(F.col(name))
            continue
        c = F.col(name)
        missing = c.isNull()
        if types[name] in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.when(missing, F.lit(values[name]).cast(types[name])).otherwise(c).alias(name))
    return df.select(*exprs)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys`` (NULLs equal): the first by ``order``.

    Planned as a window with ``row_number() = 1``, which Spark turns into a
    ``WindowGroupLimit`` so each task drops losers before the final pick.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = False,
           reject_duplicates: bool = True) -> DataFrame:
    """Insert new keys and overwrite matching keys in all columns; never delete.

    With ``null_safe=False`` keys compare by plain equality, so a target row
    with a NULL key part is never replaced (and, as in a unique index, NULL
    key parts never conflict).  With ``reject_duplicates`` a batch holding a
    key twice fails the job when it runs (``raise_error``), rather than
    letting an arbitrary copy win.

    Both sides are read once and shuffled once, on ``keys``.
    """
    both = target.withColumn("__new", F.lit(0)).unionByName(
        batch.select(*target.columns).withColumn("__new", F.lit(1)))
    both = both.withColumn("__arrived", F.sum("__new").over(Window.partitionBy(*keys)))
    new = F.col("__new") == 1
    comparable = F.lit(True)
    if not null_safe:
        for k in keys:
            comparable = comparable & F.col(k).isNotNull()
    stays = new | ~comparable | (F.col("__arrived") == 0)
    if reject_duplicates:
        message = F.concat(F.lit("upsert batch repeats key "), F.to_json(F.struct(*keys)))
        stays = F.when(new & comparable & (F.col("__arrived") > 1), F.raise_error(message)).otherwise(stays)
    return both.where(stays).drop("__new", "__arrived")


def group_max(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Independent maxima per group: ``{output: input}``.

    Each maximum is taken on its own, so two outputs can come from
    different rows.
    """
    return df.groupBy(*keys).agg(*[F.max(src).alias(out) for out, src in columns.items()])


def ratio_of_sums(df: DataFrame, keys: Sequence[str], numerator: str, denominator: str,
                  alias: str, scale: float = 100.0) -> DataFrame:
    """``sum(numerator) / sum(denominator) * scale`` per group; NULL for 0."""
    return df.groupBy(*keys).agg(
        (F.try_divide(F.sum(numerator).cast("double"), F.sum(denominator).cast("double")) * scale).alias(alias)
    )


def count_having(df: DataFrame, keys: Sequence[str], min_count: int = 2, alias: str = "count") -> DataFrame:
    """Row counts per group, keeping groups with at least ``min_count`` rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) >= min_count)


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = (), nulls_first: bool = True) -> DataFrame:
    """The ``k`` largest by ``by`` (NULLs ranked largest, as in PostgreSQL),
    ties broken by ``tiebreak``; planned as ``TakeOrderedAndProject``."""
    primary = F.desc_nulls_first(by) if nulls_first else F.desc_nulls_last(by)
    return df.orderBy(primary, *[F.asc_nulls_last(c) for c in tiebreak]).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` smallest by ``by`` (NULLs ranked largest), ties by ``tiebreak``."""
    return df.orderBy(F.asc_nulls_last(by), *[F.asc_nulls_last(c) for c in tiebreak]).limit(k)
