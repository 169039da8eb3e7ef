"""Commit ledger for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same id after a failure.
Each batch writes its outputs under folders named by its id (overwriting any
partial attempt) and then a commit marker; a batch whose marker exists is
skipped. Readers only read the folders of committed batches, so a restart
neither repeats nor loses rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.sources import snapshots


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int | str) -> str:
        name = f"{batch_id:012d}" if isinstance(batch_id, int) else str(batch_id)
        return f"{self.root}/commits/{name}"

    def done(self, batch_id: int | str) -> bool:
        return snapshots.path_exists(self.spark, self._marker(batch_id))

    def commit(self, batch_id: int | str, meta: dict | None = None) -> None:
        snapshots.write_text(self.spark, self._marker(batch_id),
                             json.dumps({"batch_id": batch_id, **(meta or {})}))

    def names(self) -> list[str]:
        """Names of the commit markers, in order (one listing, no marker is read)."""
        fs, jpath = snapshots._fs(self.spark, f"{self.root}/commits")
        if not fs.exists(jpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath)
                      if s.isFile() and not s.getPath().getName().startswith("."))

    def ids(self) -> list[int]:
        """Ids of the committed micro-batches."""
        return [int(n) for n in self.names() if n.isdigit()]

    def last(self) -> dict | None:
        """Metadata of the newest commit; only that marker is read."""
        names = self.names()
        if not names:
            return None
        return json.loads(snapshots.read_text(self.spark, f"{self.root}/commits/{names[-1]}"))

    def folder(self, table: str, batch_id: int | str) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def write(self, table: str, batch_id: int | str, frame: DataFrame) -> str:
        """Write one batch's part of ``table``, replacing a partial earlier attempt."""
        path = self.folder(table, batch_id)
        frame.write.mode("overwrite").parquet(path)
        return path

    def read(self, table: str) -> DataFrame | None:
        """The committed batches' parts of ``table`` (None when there are none).

        The table is read as one dataset partitioned by batch id and pruned to
        the committed ids, so a partial write of an unfinished batch is never read.
        """
        ids = self.ids()
        base = f"{self.root}/{table}"
        if not ids or not snapshots.path_exists(self.spark, base):
            return None
        rows = self.spark.read.option("basePath", base).parquet(base)
        return rows.where(F.col("batch").isin(*ids)).drop("batch")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything the source holds now, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class BucketedState:
    """A keyed table kept as hash buckets, so a micro-batch rewrites only the buckets it touches.

    The committed manifest maps each rewritten bucket to its folder; buckets
    never rewritten are still the initial rows. A batch writes its buckets
    under its own folder before committing, so a replayed batch overwrites
    only its own, uncommitted files. A stream that keeps several such tables
    gives each its own ``table`` name and commits each manifest as ``entry``.
    """

    def __init__(self, ledger: BatchLedger, initial: DataFrame, key: str, buckets: int = 64,
                 table: str = "state"):
        self.ledger = ledger
        self.spark = ledger.spark
        self.initial = initial
        self.key = key
        self.buckets = buckets
        self.table = table
        self.entry = "buckets" if table == "state" else f"{table}_buckets"

    def bucket_of(self, frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(frame[self.key]), F.lit(self.buckets)).cast("int")

    def manifest(self) -> dict[str, str | None]:
        last = self.ledger.last()
        return {} if last is None else last.get(self.entry, {})

    def rows(self, manifest: dict[str, str | None], buckets: list[int] | None = None) -> DataFrame:
        """The state rows of ``buckets`` (all buckets when None)."""
        wanted = [str(b) for b in (range(self.buckets) if buckets is None else buckets)]
        paths = [manifest[b] for b in wanted if manifest.get(b)]
        fresh = [int(b) for b in wanted if b not in manifest]
        cols = self.initial.columns
        parts = []
        if fresh:
            parts.append(self.initial.where(self.bucket_of(self.initial).isin(*fresh)).select(*cols))
        if paths:
            parts.append(self.spark.read.schema(self.initial.schema).parquet(*paths).select(*cols))
        if not parts:
            return self.initial.limit(0)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def replace(self, batch_id: int, touched_keys: DataFrame, recomputed: DataFrame) -> dict:
        """Swap the rows of the touched keys; return the new manifest (to commit)."""
        manifest = self.manifest()
        # At most ``buckets`` values: a small, bounded list.
        touched = sorted(r[0] for r in touched_keys.select(self.bucket_of(touched_keys).alias("b"))
                         .distinct().collect())
        before = self.rows(manifest, touched)
        kept = before.join(touched_keys, self.key, "left_anti").select(*self.initial.columns)
        new = kept.unionByName(recomputed.select(*self.initial.columns))
        path = self.ledger.folder(self.table, batch_id)
        (new.withColumn("_bucket", self.bucket_of(new)).hint("rebalance", "_bucket")
         .write.mode("overwrite").partitionBy("_bucket").parquet(path))
        out = dict(manifest)
        for b in touched:
            folder = f"{path}/_bucket={b}"
            out[str(b)] = folder if snapshots.path_exists(self.spark, folder) else None
        return out


class PartitionedLog:
    """Every micro-batch's rows, partitioned by ``column`` so a batch reads only what it needs.

    Each batch writes its rows under its own folder (``log/batch=<id>/<column>=<v>``).
    Every ``compact_every`` batches the log is rewritten into one compacted
    folder, recorded in the commit, so reads cover that folder plus the few
    batches since, and never list or read the whole history batch by batch.
    Reads prune by partition value.
    """

    def __init__(self, ledger: BatchLedger, column: str, value_of, compact_every: int = 50):
        self.ledger = ledger
        self.spark = ledger.spark
        self.column = column
        self.value_of = value_of
        self.compact_every = compact_every

    def append(self, batch_id: int, batch: DataFrame) -> None:
        (batch.withColumn(self.column, self.value_of(batch)).write.mode("overwrite")
         .partitionBy(self.column).parquet(self.ledger.folder("log", batch_id)))

    def _sources(self, meta: dict | None, current: int | None) -> list[DataFrame]:
        meta = meta or {}
        since = meta.get("log_since", 0)
        ids = [i for i in self.ledger.ids() if i >= since]
        if current is not None and current not in ids:
            ids.append(current)
        base = f"{self.ledger.root}/log"
        paths = [self.ledger.folder("log", i) for i in ids]
        paths = [p for p in paths if any(n.startswith(f"{self.column}=")
                                         for n in snapshots.list_dirs(self.spark, p))]
        parts = []
        if paths:
            parts.append(self.spark.read.option("basePath", base).parquet(*paths).drop("batch"))
        compacted = meta.get("log_compacted")
        if compacted:
            parts.append(self.spark.read.parquet(compacted))
        return parts

    def read(self, columns: list[str], meta: dict | None, current: int | None = None,
             values: list | None = None) -> DataFrame | None:
        parts = self._sources(meta, current)
        if not parts:
            return None
        rows = parts[0].select(*columns, self.column)
        for p in parts[1:]:
            rows = rows.unionByName(p.select(*columns, self.column))
        if values is not None:
            rows = rows.where(F.col(self.column).isin(*values))
        return rows.select(*columns)

    def commit_meta(self, batch_id: int, meta: dict | None, columns: list[str]) -> dict:
        """Log entries for this batch's commit; compacts the log every ``compact_every`` batches."""
        meta = meta or {}
        out = {"log_since": meta.get("log_since", 0), "log_compacted": meta.get("log_compacted")}
        if (batch_id + 1) % self.compact_every:
            return out
        parts = self._sources(meta, batch_id)
        if not parts:
            return out
        rows = parts[0].select(*columns, self.column)
        for p in parts[1:]:
            rows = rows.unionByName(p.select(*columns, self.column))
        path = f"{self.ledger.root}/log_compacted/upto={batch_id}"
        rows.write.mode("overwrite").partitionBy(self.column).parquet(path)
        return {"log_since": batch_id + 1, "log_compacted": path}
