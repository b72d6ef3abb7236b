"""A keyed table kept as a log of committed micro-batches.

Each micro-batch writes the rows it changed into ``batch=<id>``, committed once with
a marker naming its attempt (a retried batch after a restart finds the marker and
writes nothing). The current table is the latest committed row per key. Parquet
cannot update rows in place; this merge-on-read layout gives the same upsert
semantics with append-only files. :meth:`ChangeLog.compact` folds everything up to a
batch into one snapshot, so reads start from the snapshot instead of every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.sources.files import committed_path, list_names, write_once

BATCH = "_batch_id"
# Keyed logs fold their batches into a snapshot after this many micro-batches.
COMPACT_EVERY = 10


class ChangeLog:
    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def commit(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit ``rows`` as micro-batch ``batch_id``; a second commit of the same id is a no-op."""
        return write_once(rows.withColumn(BATCH, F.lit(batch_id).cast("long")), self.batch_path(batch_id),
                          partition_by=self.partition_by)

    def _committed(self, folder: str, prefix: str) -> list[tuple[int, str]]:
        out = []
        for name in sorted(list_names(self.spark, folder)):
            if name.startswith(prefix):
                p = committed_path(self.spark, f"{folder}/{name}")
                if p is not None:
                    out.append((int(name[len(prefix):]), p))
        return out

    def committed_batches(self, before: int | None = None, after: int | None = None) -> list[str]:
        return [p for i, p in self._committed(self.path, "batch=")
                if (before is None or i < before) and (after is None or i > after)]

    def history(self, before: int | None = None) -> DataFrame | None:
        """Every committed row (with its batch id), optionally only of batches before ``before``.

        All committed attempt folders are read as one table rooted at the log, so a
        filter on a partition column (such as ``period``) skips whole folders.
        """
        return self._read(self.committed_batches(before))

    def _read(self, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        df = self.spark.read.option("basePath", self.path).parquet(*paths)
        return df.drop("batch", "attempt")

    def _snapshot(self) -> tuple[int, str] | None:
        snaps = self._committed(f"{self.path}_snapshots", "upto=")
        return snaps[-1] if snaps else None

    def _latest(self, keys: list[str], order: list[str] | None, upto: int | None = None) -> DataFrame | None:
        snap = self._snapshot()
        if snap is not None and upto is not None and snap[0] > upto:
            raise ValueError(f"a snapshot beyond batch {upto} exists")
        before = None if upto is None else upto + 1
        later = self._read(self.committed_batches(before=before, after=snap[0] if snap else None))
        base = self.spark.read.parquet(snap[1]) if snap else None
        if base is None and later is None:
            return None
        hist = later if base is None else (base if later is None else base.unionByName(later))
        rank_by = [*(order or []), BATCH]
        values = [c for c in hist.columns if c not in keys]
        latest = F.max(F.struct(*[F.col(c) for c in rank_by], *[F.col(c).alias(f"v_{c}") for c in values]))
        out = hist.groupBy(*keys).agg(latest.alias("latest"))
        return out.select(*keys, *[F.col(f"latest.v_{c}").alias(c) for c in values])

    def current(self, keys: list[str], order: list[str] | None = None) -> DataFrame | None:
        """The latest committed row per key; ``order`` ranks rows within a key (default: batch id)."""
        latest = self._latest(keys, order)
        return None if latest is None else latest.drop(BATCH)

    def last_batch(self) -> int | None:
        ids = [i for i, _ in self._committed(self.path, "batch=")]
        return max(ids) if ids else None

    def committed(self, batch_id: int) -> DataFrame | None:
        """The rows of a micro-batch, if it has been committed."""
        path = committed_path(self.spark, self.batch_path(batch_id))
        return None if path is None else self.spark.read.parquet(path)

    def before(self, batch_id: int, keys: list[str]) -> DataFrame | None:
        """The latest row per key as it was before a micro-batch that is not yet committed."""
        latest = self._latest(keys, None, batch_id - 1)
        return None if latest is None else latest.drop(BATCH)

    def commit_keyed(self, rows: DataFrame, batch_id: int, keys: list[str]) -> DataFrame:
        """Commit a micro-batch of keyed rows and compact on every ``COMPACT_EVERY``-th batch."""
        rows = self.commit(rows, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact(keys, batch_id)
        return rows

    def compact(self, keys: list[str], upto: int) -> None:
        """Fold every committed batch up to ``upto`` into one snapshot, committed once."""
        snap = self._snapshot()
        if snap is not None and snap[0] >= upto:
            return
        latest = self._latest(keys, None, upto)
        if latest is not None:
            write_once(latest, f"{self.path}_snapshots/upto={upto:012d}")
