"""Writing tables: versioned snapshots, JDBC replacement, typed tables,
quarantines and read-back reconciliation."""

from indicast.sinks.store import SnapshotStore
from indicast.sinks.reconcile import reconcile

__all__ = ["SnapshotStore", "reconcile"]
