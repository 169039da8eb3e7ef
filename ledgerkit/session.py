"""Spark session settings and the shared work folder.

Jobs write their snapshots and stream checkpoints under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all
executors. Only when no folder is configured (a local run or a test) does
``work_root`` pick a fresh local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a fresh local one only if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerkit-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for this library's snapshots and stream state, inside the checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerkit"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(frame, label: str):
    """Compute ``frame`` once, write it to the checkpoint folder and return it with its lineage cut.

    The frame is persisted before the checkpoint, so the checkpoint files are
    written from the computed blocks: the plan runs once (a bare
    ``checkpoint()`` runs it a second time to write its files). ``label``
    names the step for readers of the code and logs.
    """
    checkpoint_root(frame.sparkSession)
    frame.sparkSession.sparkContext.setJobDescription(f"materialize {label}")
    cached = frame.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    frame.sparkSession.sparkContext.setJobDescription(None)
    return out


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a fresh folder under the shared checkpoint folder and read it back.

    A table that several steps read is so computed once, its lineage is cut, and
    a lost executor costs only a re-read.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
