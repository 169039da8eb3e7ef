"""Readers and writers: strict schemas, snapshot-set commits, export replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans import report_jobs
from ledgerkit.sources import snapshots
from ledgerkit.sources.tables import SchemaMismatch, read_table


def test_strict_reader_rejects_changed_types(spark, tmp_path, sf0001):
    base = tmp_path / "tables"
    lines = spark.read.parquet(os.path.join(sf0001, "order_lines.parquet"))
    lines.withColumn("quantity", F.col("quantity").cast("double")) \
        .write.parquet(str(base / "order_lines.parquet"))
    with pytest.raises(SchemaMismatch, match="quantity"):
        read_table(spark, str(base), "order_lines")
    # A products table missing most of its declared columns.
    lines.drop("discount").write.parquet(str(base / "products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(base), "products")


def test_uncommitted_sets_are_invisible(spark, tmp_path):
    root = str(tmp_path / "sets")
    first = snapshots.write_snapshot_set(spark, root, {"t": spark.range(3)})
    pending = snapshots.SnapshotSet(spark, root, "zzzz-pending")
    pending.write("t", spark.range(5))
    assert snapshots.latest_snapshot_set(spark, root) == first
    pending.commit()
    assert snapshots.latest_snapshot_set(spark, root) == pending.folder


def test_daily_export_rerun_replaces_partitions(spark, tmp_path, sf0001):
    target = str(tmp_path / "export")
    first = report_jobs.export_customer_orders_by_day(spark, sf0001, target=target).count()
    second = report_jobs.export_customer_orders_by_day(spark, sf0001, target=target)
    assert second.count() == first
    days = {r.order_day for r in second.select("order_day").distinct().collect()}
    folders = {n for n in os.listdir(target) if n.startswith("order_day=")}
    assert folders == {f"order_day={d.isoformat()}" for d in days}


def test_strict_reader_allows_extra_columns(spark, tmp_path, sf0001):
    base = tmp_path / "tables"
    spark.read.parquet(os.path.join(sf0001, "subjects.parquet")) \
        .withColumn("campus", F.lit("north")).write.parquet(str(base / "subjects.parquet"))
    got = read_table(spark, str(base), "subjects")
    assert got.columns == ["subject_id", "subject_name", "remaining_seats"]
    assert got.count() == spark.read.parquet(os.path.join(sf0001, "subjects.parquet")).count()


def test_intermediate_tables_are_compact_files(spark):
    """Serialized rows take many times the room, and long to write and to read again."""
    from ledgerkit.session import stored
    out = stored(spark.range(10).withColumnRenamed("id", "n"), "numbers")
    assert out.inputFiles() and all(f.endswith(".parquet") for f in out.inputFiles())
    assert sorted(r.n for r in out.collect()) == list(range(10))
