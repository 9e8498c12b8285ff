"""Versioned Parquet snapshots of a table.

Each write lands in a new folder ``<root>/<table>/v=<n>``.  Spark's file
committer writes ``_SUCCESS`` only when every task of the job has committed,
so a reader that picks the highest version holding ``_SUCCESS`` never sees a
partly written table, and a failed write leaves the previous version
readable.  Replacing a table is "write the next version"; nothing is
overwritten in place, which also sidesteps Spark's rule that a table cannot
be overwritten while it is being read.

Assumes a single writer per table.  Old versions are kept; prune them with a
retention job if needed.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)(?:-([0-9a-z]+))?$")


def batch_mark(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names one micro-batch of one stream checkpoint.

    Batch numbers start again with every new checkpoint, so the checkpoint's
    own id is part of the mark.
    """
    identity = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{hashlib.sha256(identity.encode()).hexdigest()[:16]}b{batch_id}x"


class SnapshotStore:
    """Tables stored as versioned snapshots below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so HDFS and object stores work)
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _scan(self, table: str) -> list[tuple[int, str, bool]]:
        """(version, folder path, committed) for every version folder."""
        fs, p = self._fs_path(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                path = status.getPath().toString()
                out.append((int(m.group(1)), path, self._exists(f"{path}/_SUCCESS")))
        return sorted(out)

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first."""
        return sorted({v for v, _, ok in self._scan(table) if ok})

    def _next_version(self, table: str) -> int:
        return max([v for v, _, _ in self._scan(table)], default=0) + 1

    def path(self, table: str, version: int) -> str:
        """The committed folder of ``version`` (or where it would be written)."""
        for v, path, ok in self._scan(table):
            if v == version and ok:
                return path
        return f"{self.root}/{table}/v={version:08d}"

    def latest_path(self, table: str) -> str | None:
        committed = [(v, path) for v, path, ok in self._scan(table) if ok]
        return committed[-1][1] if committed else None

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def has(self, table: str, mark: str) -> bool:
        """Whether a committed version was written with ``mark``."""
        names = (path.rsplit("/", 1)[-1] for _, path, ok in self._scan(table) if ok)
        return any((_VERSION.match(name)[2] or "").startswith(mark) for name in names)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              version: int | None = None, mark: str = "") -> str:
        """Write ``df`` as the next (or the given) version; return its path.

        ``mark`` (digits and small letters) names what the version applied.
        """
        v = self._next_version(table) if version is None else version
        # A retried write of the same version gets its own folder, so a
        # half-written attempt never blocks or mixes with the retry.
        target = f"{self.root}/{table}/v={v:08d}-{mark}{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The latest committed version (or the given one)."""
        if version is None:
            target = self.latest_path(table)
            if target is None:
                raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        else:
            target = self.path(table, version)
        return self.spark.read.parquet(target)

    def read_or(self, table: str, empty: DataFrame) -> DataFrame:
        """The latest version, or ``empty`` when the table does not exist yet."""
        target = self.latest_path(table)
        if target is None:
            return empty
        return self.spark.read.schema(empty.schema).parquet(target)
