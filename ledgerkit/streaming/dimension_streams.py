"""Streams that keep a keyed table current while late rows keep arriving.

Rows may arrive after rows of later times. Each micro-batch first appends its
rows to a log (one folder per batch, partitioned by key bucket or by day),
then recomputes only the keys (or days) it touched from their whole log, so the result never depends on arrival order:
it always equals the batch job over everything received so far. The keyed
tables are kept in hash buckets (``BucketedState``), so a batch rewrites only
the buckets holding the keys it touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import change_requests, scd
from ledgerkit.streaming.ledger import BatchLedger, BucketedState, PartitionedLog, run_available

STAGING_COLUMNS = ["customer_id", "name", "email", "address", "extracted_at"]
CONFLICT_SCHEMA = "customer_id long, load_date date, images long"


def _key_log(ledger: BatchLedger, state: BucketedState, compact_every: int) -> PartitionedLog:
    return PartitionedLog(ledger, "_bucket", state.bucket_of, compact_every)


def _touched_buckets(state: BucketedState, keys: DataFrame) -> list[int]:
    # At most ``state.buckets`` values: a small, bounded list.
    return sorted(r[0] for r in keys.select(state.bucket_of(keys)).distinct().collect())


def _day_log(ledger: BatchLedger, compact_every: int = 50) -> PartitionedLog:
    return PartitionedLog(ledger, "_day", lambda frame: F.to_date(frame["extracted_at"]),
                          compact_every)


def change_request_stream(spark: SparkSession, requests_stream: DataFrame,
                          allotments: DataFrame, root: str, buckets: int = 64,
                          compact_every: int = 50) -> BatchLedger:
    """Apply subject change requests as they arrive, ordered by request time, not arrival."""
    ledger = BatchLedger(spark, root)
    state = BucketedState(ledger, allotments.select(*change_requests.ALLOTMENT_COLUMNS),
                          "student_id", buckets)

    log = _key_log(ledger, state, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        meta = ledger.last()
        if batch.isEmpty():
            ledger.commit(batch_id, {**(meta or {}), "batch_id": batch_id})
            return
        log.append(batch_id, batch)
        touched = batch.select("student_id").distinct()
        history = log.read(batch.columns, meta, batch_id, _touched_buckets(state, touched))
        recomputed = change_requests.apply_change_requests(
            allotments.join(touched, "student_id", "left_semi"),
            history.join(touched, "student_id", "left_semi"))
        ledger.commit(batch_id, {"buckets": state.replace(batch_id, touched, recomputed),
                                 **log.commit_meta(batch_id, meta, batch.columns)})

    run_available(requests_stream, handle, f"{root}/_checkpoint")
    return ledger


def latest_day_images(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per key, the image of the latest extract day on which the key is not a conflict.

    Returns (images, conflicts per key and day).
    """
    daily = scd.staging_images(rows, per_day=True)
    conflicts = daily.where(F.col("conflict")).select("customer_id", "load_date", "images")
    clean = scd.clean_images(daily)
    latest = clean.groupBy("customer_id").agg(
        F.max_by(F.struct("name", "email", "address"), F.col("load_date")).alias("_img"))
    images = latest.select("customer_id", "_img.name", "_img.email", "_img.address")
    return images, conflicts


def upsert_stream(spark: SparkSession, staging_stream: DataFrame, dim: DataFrame,
                  root: str, buckets: int = 64, compact_every: int = 50) -> BatchLedger:
    """Type 1 upsert per extract day, kept current as staging rows arrive.

    Loading every day in order overwrites each key with each day's image, so
    the result is the dimension with every key's image from its latest
    non-conflicting day. Keys skipped as conflicts are kept beside it, one row
    per key and day (``upsert_conflicts``); a late row may add or settle one.
    """
    ledger = BatchLedger(spark, root)
    base = dim.select("customer_id", "name", "email", "address")
    state = BucketedState(ledger, base, "customer_id", buckets)
    skipped = _conflict_state(ledger, buckets)

    log = _key_log(ledger, state, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        meta = ledger.last()
        if batch.isEmpty():
            ledger.commit(batch_id, {**(meta or {}), "batch_id": batch_id})
            return
        log.append(batch_id, batch)
        touched = batch.select("customer_id").distinct()
        history = log.read(batch.columns, meta, batch_id, _touched_buckets(state, touched))
        images, conflicts = latest_day_images(history.join(touched, "customer_id", "left_semi"))
        recomputed = scd.scd_type1(base.join(touched, "customer_id", "left_semi"), images)
        ledger.commit(batch_id, {state.entry: state.replace(batch_id, touched, recomputed),
                                 skipped.entry: skipped.replace(batch_id, touched, conflicts),
                                 **log.commit_meta(batch_id, meta, batch.columns)})

    run_available(staging_stream, handle, f"{root}/_checkpoint")
    return ledger


def _conflict_state(ledger: BatchLedger, buckets: int) -> BucketedState:
    return BucketedState(ledger, ledger.spark.createDataFrame([], CONFLICT_SCHEMA), "customer_id", buckets,
                         table="conflicts")


def upsert_conflicts(ledger: BatchLedger, buckets: int = 64) -> DataFrame:
    """Keys that the upsert stream skipped: ``customer_id``, ``load_date`` and the number of differing ``images``."""
    state = _conflict_state(ledger, buckets)
    return state.rows(state.manifest())


def _load_days(spark: SparkSession, ledger: BatchLedger, tag: str, log: PartitionedLog,
               meta: dict | None, current_batch: int | None, dim: DataFrame,
               loaded: dict[str, str], days: list[dt.date]) -> dict[str, str]:
    """Type 2 loads for ``days`` in one pass, starting after the loads in ``loaded``.

    ``loaded`` maps the last day of each committed load to its snapshot. Only
    the log partitions of ``days`` are read.
    """
    if not days:
        return loaded
    current = (spark.read.parquet(loaded[max(loaded)]) if loaded
               else dim.select(*scd.SCD2_COLUMNS))
    rows = log.read(STAGING_COLUMNS, meta, current_batch, list(days))
    images = scd.clean_images(scd.staging_images(rows, per_day=True))
    path = f"{ledger.root}/loads/{tag}/{days[-1].isoformat()}"
    scd.scd_type2_days(current, images).write.mode("overwrite").parquet(path)
    return {**loaded, days[-1].isoformat(): path}


def type2_stream(spark: SparkSession, staging_stream: DataFrame, dim: DataFrame,
                 root: str, allowance_days: int = 0, compact_every: int = 50) -> BatchLedger:
    """Type 2 loads per extract day, each run once the day is complete.

    A day is complete when rows more than ``allowance_days`` days later have
    arrived; each micro-batch loads its newly complete days in one pass. The
    committed manifest lists the snapshot after each load by its last day. A
    late row for a loaded day rolls back to the last snapshot before that day
    and reloads from there, so the final dimension equals the replay.
    """
    ledger = BatchLedger(spark, root)
    log = _day_log(ledger, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        last = ledger.last()
        loaded = {} if last is None else last["loaded"]
        log.append(batch_id, batch)
        # One entry per calendar day: small, bounded lists, kept in the commits.
        touched = sorted(r[0] for r in batch.select(F.to_date("extracted_at")).distinct().collect())
        days = sorted({dt.date.fromisoformat(d) for d in (last or {}).get("days", [])} | set(touched))
        if touched:
            # Loads that end on or after a day this batch touched are redone.
            loaded = {d: p for d, p in loaded.items() if d < touched[0].isoformat()}
        horizon = days[-1] - dt.timedelta(days=allowance_days) if days else None
        after = max(loaded) if loaded else ""
        todo = [d for d in days if d < horizon and d.isoformat() > after] if horizon else []
        loaded = _load_days(spark, ledger, str(batch_id), log, last, batch_id, dim, loaded, todo)
        ledger.commit(batch_id, {"loaded": loaded, "days": [d.isoformat() for d in days],
                                 **log.commit_meta(batch_id, last, STAGING_COLUMNS)})

    run_available(staging_stream, handle, f"{root}/_checkpoint")
    return ledger


def finish_type2_stream(spark: SparkSession, ledger: BatchLedger, dim: DataFrame) -> DataFrame:
    """Load the days still open when the source is drained; return the final dimension."""
    last = ledger.last()
    loaded = {} if last is None else last["loaded"]
    log = _day_log(ledger)
    days = [dt.date.fromisoformat(d) for d in (last or {}).get("days", [])]
    after = max(loaded) if loaded else ""
    todo = [d for d in days if d.isoformat() > after]
    # Reading the final state writes its own snapshot but commits nothing:
    # the stream, when it runs again, continues from its last micro-batch.
    loaded = _load_days(spark, ledger, "final", log, last, None, dim, loaded, todo)
    if not loaded:
        return dim.select(*scd.SCD2_COLUMNS)
    return spark.read.parquet(loaded[max(loaded)])


def read_state(spark: SparkSession, ledger: BatchLedger, initial: DataFrame, key: str,
               buckets: int = 64) -> DataFrame:
    """The keyed table a bucketed stream keeps, as of its last committed batch."""
    state = BucketedState(ledger, initial, key, buckets)
    return state.rows(state.manifest())
