"""Write several result tables together as one snapshot set.

A job that changes several tables (order lines and stock, a dimension and its
history) derives all outputs from one decision frame and writes them into one
new folder. The set becomes visible only when a ``_COMMITTED`` marker is
written after every table, so a failed run leaves earlier sets whole and
readers never see half a set. Folders are never overwritten or reused.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def modified_at(spark: SparkSession, path: str) -> int:
    """Modification time of ``path`` in milliseconds (0 when it does not exist)."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else 0


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits the glob ``pattern``."""
    fs, jpath = _fs(spark, pattern)
    return bool(fs.globStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a marker or a manifest) on the cluster file system.

    It is written under another name and renamed, so it appears whole or not at all.
    """
    fs, jpath = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, jpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


class SnapshotSet:
    """A new, uncommitted set folder under ``root``; tables are added, then the set is committed."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        now = time.time_ns()                             # sets of one second keep their order
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9))
        set_id = name or f"{stamp}.{now % 10**9:09d}-{uuid.uuid4().hex[:12]}"
        self.folder = f"{root.rstrip('/')}/{set_id}"
        self.tables: list[str] = []

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as table ``name`` of the set and return it read back."""
        path = f"{self.folder}/{name}"
        frame.write.mode("overwrite").parquet(path)
        self.tables.append(name)
        # The schema is known: reading back needs no inference pass over the files.
        return self.spark.read.schema(frame.schema).parquet(path)

    def commit(self, meta: dict | None = None) -> str:
        write_text(self.spark, f"{self.folder}/{MARKER}",
                   json.dumps({"tables": sorted(self.tables), **(meta or {})}))
        return self.folder

    def committed(self) -> bool:
        return path_exists(self.spark, f"{self.folder}/{MARKER}")


def read_marker(spark: SparkSession, folder: str) -> dict:
    return json.loads(read_text(spark, f"{folder}/{MARKER}"))


def write_snapshot_set(spark: SparkSession, root: str, frames: dict[str, DataFrame],
                       meta: dict | None = None) -> str:
    """Write every frame to ``root/<set>/<name>`` and commit the set; return its folder."""
    snap = SnapshotSet(spark, root)
    for name, frame in frames.items():
        snap.write(name, frame)
    return snap.commit(meta)


def latest_snapshot_set(spark: SparkSession, root: str) -> str | None:
    """The newest committed set under ``root``, or None."""
    for name in reversed(list_dirs(spark, root)):
        folder = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{folder}/{MARKER}"):
            return folder
    return None


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")
