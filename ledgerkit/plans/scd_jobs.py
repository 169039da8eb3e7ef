"""Customer dimension jobs: the loads of each type, their checks and replays.

A load job reads the dimension and the staging extract, rejects conflicting
staging keys (written beside the result as ``conflicts``), and writes the new
dimension snapshot set to a new folder. The returned frame is read back from
that folder, so later steps do not recompute the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import scd
from ledgerkit.sources import snapshots
from ledgerkit.sources.tables import read_table
from ledgerkit.session import materialize, new_run_dir

LOAD_DATE = dt.date(2027, 1, 4)
AS_OF_REPORT_DATE = dt.date(2025, 6, 30)


def _inputs(spark: SparkSession, base_dir: str):
    dim = read_table(spark, base_dir, "dim_customer")
    # Each load reads the images several times (join, new keys, report): build them once.
    images = materialize(scd.staging_images(read_table(spark, base_dir, "staging_customer")),
                         "staging-images")
    return dim, images


def _conflicts(images: DataFrame) -> DataFrame:
    return images.where(F.col("conflict")).select("customer_id", "extracted_at", "images")


def _load(spark: SparkSession, job: str, frames: dict[str, DataFrame], output: str,
          target: str | None) -> DataFrame:
    folder = snapshots.write_snapshot_set(spark, target or new_run_dir(spark, job), frames)
    return snapshots.read_snapshot(spark, folder, output)


def load_type0(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    dim, images = _inputs(spark, base_dir)
    out = scd.scd_type0(dim, scd.clean_images(images))
    return _load(spark, "scd_type0", {"dim_customer": out, "conflicts": _conflicts(images)},
                 "dim_customer", target)


def load_type1(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    dim, images = _inputs(spark, base_dir)
    out = scd.scd_type1(dim, scd.clean_images(images))
    return _load(spark, "scd_type1", {"dim_customer": out, "conflicts": _conflicts(images)},
                 "dim_customer", target)


def load_type2(spark: SparkSession, base_dir: str, as_of: dt.date = LOAD_DATE,
               target: str | None = None) -> DataFrame:
    dim, images = _inputs(spark, base_dir)
    out = scd.scd_type2(dim, scd.clean_images(images), as_of)
    return _load(spark, "scd_type2", {"dim_customer": out, "conflicts": _conflicts(images)},
                 "dim_customer", target)


def load_type3(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    dim, images = _inputs(spark, base_dir)
    out = scd.scd_type3(dim, scd.clean_images(images))
    return _load(spark, "scd_type3", {"dim_customer": out, "conflicts": _conflicts(images)},
                 "dim_customer", target)


def _type4_loads(spark: SparkSession, root: str) -> dict[str, str]:
    """The committed set folder of each load date under ``root``."""
    folders = [f"{root}/{name}" for name in snapshots.list_dirs(spark, root)]
    return {snapshots.read_marker(spark, f)["load_date"]: f for f in folders
            if snapshots.path_exists(spark, f"{f}/{snapshots.MARKER}")}


def _type4(spark: SparkSession, base_dir: str, as_of: dt.date, target: str | None) -> str:
    root = target or new_run_dir(spark, "scd_type4")
    done = _type4_loads(spark, root)
    if as_of.isoformat() in done:
        return done[as_of.isoformat()]
    dim, images = _inputs(spark, base_dir)
    if done:
        dim = snapshots.read_snapshot(spark, snapshots.latest_snapshot_set(spark, root), "dim_customer")
    stamp = dt.datetime(as_of.year, as_of.month, as_of.day)
    out, history = scd.scd_type4(dim, scd.clean_images(images), stamp)
    return snapshots.write_snapshot_set(
        spark, root, {"dim_customer": out, "history": history, "conflicts": _conflicts(images)},
        {"load_date": as_of.isoformat()})


def load_type4(spark: SparkSession, base_dir: str, as_of: dt.date = LOAD_DATE,
               target: str | None = None) -> DataFrame:
    return snapshots.read_snapshot(spark, _type4(spark, base_dir, as_of, target), "dim_customer")


def load_type4_history(spark: SparkSession, base_dir: str, as_of: dt.date = LOAD_DATE,
                       target: str | None = None) -> DataFrame:
    """The history table after the load: the rows of every load committed under ``target``.

    A load starts from the dimension that the last committed one left, and adds
    its rows by committing its set, so a stopped load adds none. A load date
    that is committed already is not loaded again.
    """
    root = target or new_run_dir(spark, "scd_type4")
    _type4(spark, base_dir, as_of, root)
    return spark.read.parquet(*[f"{f}/history" for f in _type4_loads(spark, root).values()])


def load_type6(spark: SparkSession, base_dir: str, as_of: dt.date = LOAD_DATE,
               target: str | None = None) -> DataFrame:
    dim, images = _inputs(spark, base_dir)
    out = scd.scd_type6(dim, scd.clean_images(images), as_of)
    return _load(spark, "scd_type6", {"dim_customer": out, "conflicts": _conflicts(images)},
                 "dim_customer", target)


def audit_type2_load(spark: SparkSession, base_dir: str) -> DataFrame:
    dim, images = _inputs(spark, base_dir)
    return scd.scd_load_audit(dim, images)


def staging_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd.staging_key_conflicts(read_table(spark, base_dir, "staging_customer"))


def dimension_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd.current_rows(read_table(spark, base_dir, "dim_customer"))


def dimension_as_of(spark: SparkSession, base_dir: str,
                    day: dt.date = AS_OF_REPORT_DATE) -> DataFrame:
    return scd.rows_valid_on(read_table(spark, base_dir, "dim_customer"), day)


def dimension_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd.dimension_integrity(read_table(spark, base_dir, "dim_customer"))


def replay_type2(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                 stop_after: int | None = None, days_per_load: int = 31) -> DataFrame:
    """Apply one type 2 load per extract day, in date order, from the starting dimension.

    A day's image per key is its row with that day's greatest extract time;
    keys with disagreeing rows at that instant are skipped that day. Days are
    loaded in batches of ``days_per_load`` consecutive days, each batch in one
    pass (``scd_type2_days``) and committed as its own snapshot set recording
    its last day, so a stopped run resumes after the last committed day when
    called again with the same ``run_dir``. ``stop_after`` ends the call
    after that many newly committed batches.
    """
    return _replay(spark, base_dir, "scd_type2_replay", scd.SCD2_COLUMNS,
                   lambda dim, images: {"dim_customer": scd.scd_type2_days(dim, images)},
                   run_dir, stop_after, days_per_load)[0]


def _replay(spark: SparkSession, base_dir: str, job: str, columns: list[str],
            load: Callable[[DataFrame, DataFrame], dict[str, DataFrame]], run_dir: str | None,
            stop_after: int | None, days_per_load: int) -> tuple[DataFrame, list[str]]:
    """Run ``load`` over batches of extract days, each onto the dimension that the one before left.

    Returns the last dimension and the folders of all committed sets.
    """
    run = run_dir or new_run_dir(spark, job)
    images_path = f"{run}/daily_images"
    staging = read_table(spark, base_dir, "staging_customer")
    daily = scd.clean_images(scd.staging_images(staging, per_day=True))
    daily_schema = daily.schema                          # an empty extract leaves no file to infer it from
    if not snapshots.path_exists(spark, f"{images_path}/_SUCCESS"):
        daily.write.mode("overwrite").partitionBy("load_date").parquet(images_path)
    daily = spark.read.schema(daily_schema).parquet(images_path)
    # One entry per calendar day: a small, bounded list.
    days = sorted(r[0] for r in daily.select("load_date").distinct().collect())
    dim = read_table(spark, base_dir, "dim_customer").select(*columns)
    batches = [days[i:i + days_per_load] for i in range(0, len(days), days_per_load)]
    loaded, folders = 0, []
    for batch in batches:
        name = batch[-1].isoformat()
        folder = f"{run}/loads/{name}"
        if not snapshots.path_exists(spark, f"{folder}/{snapshots.MARKER}"):
            if stop_after is not None and loaded >= stop_after:
                break
            images = daily.where(F.col("load_date").between(batch[0], batch[-1]))
            snap = snapshots.SnapshotSet(spark, f"{run}/loads", name)
            for table, frame in load(dim, images).items():
                snap.write(table, frame)
            snap.commit({"first_day": batch[0].isoformat(), "last_day": name})
            loaded += 1
        dim = snapshots.read_snapshot(spark, folder, "dim_customer")
        folders.append(folder)
    return dim, folders


def replay_type4_history(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                         stop_after: int | None = None, days_per_load: int = 31) -> DataFrame:
    """The history that successive daily type 4 loads leave, each onto the dimension after the last.

    Batches, commits and restarts work as in ``replay_type2``. A set holds its
    loads' history rows beside the dimension they leave, so both grow together
    and a repeated or stopped run neither loses nor repeats rows.
    """
    def load(dim: DataFrame, images: DataFrame) -> dict[str, DataFrame]:
        after, history = scd.scd_type4_days(dim, images)
        return {"dim_customer": after, "history": history}

    dim, folders = _replay(spark, base_dir, "scd_type4_replay", [scd.KEY, *scd.ATTRIBUTES], load, run_dir,
                           stop_after, days_per_load)
    if not folders:                                      # no extract, no history
        return dim.limit(0).withColumn("archive_date", F.lit(None).cast("timestamp_ntz"))
    return spark.read.parquet(*[f"{folder}/history" for folder in folders])


def replay_type6(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                 stop_after: int | None = None, days_per_load: int = 31) -> DataFrame:
    """The dimension after one type 6 load per extract day, with batches and restarts as in ``replay_type2``."""
    return _replay(spark, base_dir, "scd_type6_replay", scd.SCD6_COLUMNS,
                   lambda dim, images: {"dim_customer": scd.scd_type6_days(dim, images)},
                   run_dir, stop_after, days_per_load)[0]


def repair_dimension(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The customer dimension without overlapping versions, written as a new snapshot set."""
    dim = read_table(spark, base_dir, "dim_customer")
    return _load(spark, "dim_customer_repair", {"dim_customer": scd.repaired(dim)}, "dim_customer", target)
