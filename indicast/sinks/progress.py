"""Which deliveries a stored rates table has seen, as far as later ones need it.

One row beside the table: the order of the latest full load, which hides all
that was delivered before it, and of the latest delivery.  It is written before
the table itself.  A run that stops in between is repeated, and finds the same
maxima.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicast.sinks.store import SnapshotStore

Order = tuple[_dt.datetime, int | None]
_SCHEMA = "full_at timestamp_ntz, full_id long, latest_at timestamp_ntz, latest_id long"


class Progress(NamedTuple):
    last_full: Order | None = None
    latest: Order | None = None


def _later(a: Order | None, b: Order | None) -> Order | None:
    known = [order for order in (a, b) if order is not None]
    return max(known, key=lambda order: (order[0], -1 if order[1] is None else order[1]), default=None)


def _table(table: str) -> str:
    return f"{table}_progress"


def read_progress(store: SnapshotStore, table: str) -> Progress:
    row = store.read_or(_table(table), store.spark.createDataFrame([], _SCHEMA)).first()
    if row is None:
        return Progress()
    return Progress(*[None if at is None else (at, of) for at, of in ((row[0], row[1]), (row[2], row[3]))])


def write_progress(store: SnapshotStore, table: str, progress: Progress) -> None:
    row = [value for order in progress for value in (order or (None, None))]
    store.write(_table(table), store.spark.createDataFrame([tuple(row)], _SCHEMA).coalesce(1))


def add_deliveries(store: SnapshotStore, table: str, deliveries: DataFrame) -> Progress:
    """Record ``deliveries`` (delivery_id, kind, delivered_at) and return the new progress."""
    order = F.struct(F.col("delivered_at").alias("at"), F.col("delivery_id").alias("id"))
    full, latest = deliveries.agg(F.max(F.when(F.col("kind") == "full", order)), F.max(order)).first()
    known = read_progress(store, table)
    new = Progress(_later(known.last_full, full and tuple(full)), _later(known.latest, latest and tuple(latest)))
    if new != known:
        write_progress(store, table, new)
    return new
