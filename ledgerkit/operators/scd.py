"""Slowly changing dimension loads (types 0, 1, 2, 3, 4 and 6) and their checks.

Every load is a pure function from the dimension snapshot before the load and
the staging extract to the snapshot after it; nothing is updated in place.

Staging image: per key, the staging row with the greatest extract time.
Exact re-sent rows count once. A key whose rows at that instant disagree is a
conflict: it takes no part in the load and is reported instead.

Changed: name, email or address differ with both sides non-null, compared as
exact text. A change to or from null is no change (``null_safe=True`` turns
such changes into changes).

One shuffle by key classifies every key; the dimension is joined to the
(one row per key) image table, so no key is duplicated by the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.dates import wall_clock_literal
from ledgerkit.operators.scan import DEFAULT_ROWS_PER_CHUNK, plan_chunks, running_max_before

KEY = "customer_id"
ATTRIBUTES = ("name", "email", "address")


def staging_images(staging: DataFrame, key: str = KEY, attributes: Sequence[str] = ATTRIBUTES,
                   stamp: str = "extracted_at", per_day: bool = False) -> DataFrame:
    """Latest image per key (per key and extract day with ``per_day``).

    Returns key, [load_date,] extracted_at, the attributes, images (number of
    distinct images at the latest instant) and conflict (images > 1).
    """
    group = [key] + (["load_date"] if per_day else [])
    rows = staging.select(key, stamp, *attributes)
    if per_day:
        rows = rows.withColumn("load_date", F.to_date(stamp))
    # Re-sent copies collapse in a map-side partial aggregate before any shuffle,
    # so a key sent again and again does not grow a group.
    rows = rows.distinct()
    latest = rows.groupBy(*group).agg(F.max(stamp).alias("_latest"))
    at_latest = rows.join(latest, [*group]).where(F.col(stamp) == F.col("_latest"))
    agg = at_latest.groupBy(*group, stamp).agg(
        F.count(F.lit(1)).alias("images"),
        *[F.first(a).alias(a) for a in attributes])
    return agg.withColumn("conflict", F.col("images") > 1)


def clean_images(images: DataFrame) -> DataFrame:
    """Images of the keys that take part in a load (conflicts removed)."""
    return images.where(~F.col("conflict"))


def staging_key_conflicts(staging: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose rows at their latest extract time disagree, with the number of images."""
    return (staging_images(staging, key).where(F.col("conflict"))
            .select(key, "extracted_at", F.col("images").cast("bigint")))


def changed(dim_prefix: str = "d_", image_prefix: str = "s_",
            attributes: Sequence[str] = ATTRIBUTES, null_safe: bool = False) -> Column:
    """True when a dimension row differs from the image (both sides non-null by default)."""
    parts = []
    for a in attributes:
        d, s = F.col(dim_prefix + a), F.col(image_prefix + a)
        parts.append(~d.eqNullSafe(s) if null_safe else (d != s))
    cond = parts[0]
    for p in parts[1:]:
        cond = cond | p
    return F.coalesce(cond, F.lit(False))


def _image_side(images: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    return images.select(F.col(key).alias("_img_key"), F.lit(True).alias("_has_image"),
                         *[F.col(a).alias("s_" + a) for a in attributes])


def _with_image(dim: DataFrame, images: DataFrame, key: str,
                attributes: Sequence[str]) -> DataFrame:
    """Every dimension row with its key's image columns (``s_*``) when the key has one."""
    d = dim.select(*[F.col(c).alias("d_" + c) if c in attributes else F.col(c)
                     for c in dim.columns])
    joined = d.join(_image_side(images, key, attributes),
                    d[key] == F.col("_img_key"), "left")
    return joined.withColumn("_has_image", F.coalesce(F.col("_has_image"), F.lit(False)))


def _new_keys(dim: DataFrame, images: DataFrame, key: str) -> DataFrame:
    return images.join(dim.select(key).distinct(), key, "left_anti")


def scd_type0(dim: DataFrame, images: DataFrame, key: str = KEY,
              attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Insert new keys; ignore changes to known ones."""
    cols = [key, *attributes]
    return dim.select(*cols).unionByName(_new_keys(dim, images, key).select(*cols))


def scd_type1(dim: DataFrame, images: DataFrame, key: str = KEY,
              attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Overwrite every row of a known key with its image, nulls included; insert new keys."""
    cols = [key, *attributes]
    j = _with_image(dim.select(*cols), images, key, attributes)
    kept = j.select(key, *[F.when(F.col("_has_image"), F.col("s_" + a))
                           .otherwise(F.col("d_" + a)).alias(a) for a in attributes])
    return kept.unionByName(_new_keys(dim, images, key).select(*cols))


def scd_type3(dim: DataFrame, images: DataFrame, key: str = KEY,
              attributes: Sequence[str] = ATTRIBUTES, tracked: str = "address",
              previous: str = "previous_address") -> DataFrame:
    """Keep one previous value of ``tracked`` beside the current one; other attributes stay."""
    cols = [key, *attributes, previous]
    j = _with_image(dim.select(*cols), images, key, attributes)
    moved = F.coalesce(F.col("d_" + tracked) != F.col("s_" + tracked), F.lit(False))
    out = [F.col(key)]
    for a in attributes:
        if a == tracked:
            out.append(F.when(moved, F.col("s_" + a)).otherwise(F.col("d_" + a)).alias(a))
        else:
            out.append(F.col("d_" + a).alias(a))
    out.append(F.when(moved, F.col("d_" + tracked)).otherwise(F.col(previous)).alias(previous))
    new = _new_keys(dim, images, key).select(
        key, *attributes, F.lit(None).cast("string").alias(previous))
    return j.select(*out).unionByName(new)


def scd_type4(dim: DataFrame, images: DataFrame, as_of: dt.datetime, key: str = KEY,
              attributes: Sequence[str] = ATTRIBUTES,
              null_safe: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type 1 load plus the archived old images of changed rows; returns (dimension, history)."""
    cols = [key, *attributes]
    j = _with_image(dim.select(*cols), images, key, attributes)
    history = (j.where(F.col("_has_image") & changed(null_safe=null_safe, attributes=attributes))
               .select(key, *[F.col("d_" + a).alias(a) for a in attributes],
                       wall_clock_literal(as_of).alias("archive_date")))
    return scd_type1(dim, images, key, attributes), history


SCD2_COLUMNS = [KEY, *ATTRIBUTES, "start_date", "end_date", "is_current"]


def scd_type2(dim: DataFrame, images: DataFrame, as_of: dt.date, key: str = KEY,
              attributes: Sequence[str] = ATTRIBUTES, null_safe: bool = False) -> DataFrame:
    """Close changed current versions and open a version for every key left without one.

    A current row (flag true) of a key with an image is closed when changed:
    end_date = as_of and the flag false. Each image key with no current row
    afterwards (new, changed, or only closed or null-flag rows) gets one new
    row with start_date = as_of, no end date, flagged current.
    """
    cols = [key, *attributes, "start_date", "end_date", "is_current"]
    j = _with_image(dim.select(*cols), images, key, attributes)
    day = F.lit(as_of).cast(T.DateType())
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    close = F.col("_has_image") & is_cur & changed(null_safe=null_safe, attributes=attributes)
    j = j.withColumn("_close", close)
    rows = j.select(key, *[F.col("d_" + a).alias(a) for a in attributes],
                    "start_date",
                    F.when(F.col("_close"), day).otherwise(F.col("end_date")).alias("end_date"),
                    F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current"))
                    .alias("is_current"))
    # Keys that keep a current row after the closing step.
    still_current = (j.where(is_cur & ~F.col("_close") & F.col("_has_image"))
                     .select(key).distinct())
    opened = (images.join(still_current, key, "left_anti")
              .select(key, *attributes, day.alias("start_date"),
                      F.lit(None).cast(T.DateType()).alias("end_date"),
                      F.lit(True).alias("is_current")))
    return rows.unionByName(opened)


SCD6_COLUMNS = [KEY, *ATTRIBUTES, "previous_address", "start_date", "end_date", "is_current"]


def scd_type6(dim: DataFrame, images: DataFrame, as_of: dt.date, key: str = KEY,
              attributes: Sequence[str] = ATTRIBUTES, tracked: str = "address",
              previous: str = "previous_address", null_safe: bool = False) -> DataFrame:
    """Type 2 versions that also carry the previous value of ``tracked``.

    The snapshot before the load decides. Each changed current row is closed
    and gets one successor: the image, with ``previous`` = the closed row's
    value. Keys absent from the dimension are inserted with no previous value.
    Keys with no current row are not reopened.
    """
    cols = [key, *attributes, previous, "start_date", "end_date", "is_current"]
    j = _with_image(dim.select(*cols), images, key, attributes)
    day = F.lit(as_of).cast(T.DateType())
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    j = j.withColumn("_close", F.col("_has_image") & is_cur
                     & changed(null_safe=null_safe, attributes=attributes))
    rows = j.select(key, *[F.col("d_" + a).alias(a) for a in attributes], previous,
                    "start_date",
                    F.when(F.col("_close"), day).otherwise(F.col("end_date")).alias("end_date"),
                    F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current"))
                    .alias("is_current"))
    successors = j.where(F.col("_close")).select(
        key, *[F.col("s_" + a).alias(a) for a in attributes],
        F.col("d_" + tracked).alias(previous), day.alias("start_date"),
        F.lit(None).cast(T.DateType()).alias("end_date"), F.lit(True).alias("is_current"))
    new = _new_keys(dim, images, key).select(
        key, *attributes, F.lit(None).cast("string").alias(previous), day.alias("start_date"),
        F.lit(None).cast(T.DateType()).alias("end_date"), F.lit(True).alias("is_current"))
    return rows.unionByName(successors).unionByName(new)


def scd_load_audit(dim: DataFrame, images: DataFrame, key: str = KEY,
                   attributes: Sequence[str] = ATTRIBUTES, null_safe: bool = False) -> DataFrame:
    """Classify every staging key before a type 2 load.

    ``images`` must include conflicting keys (the output of ``staging_images``).
    Status: conflict, new, reopened (no current row), changed (a current row
    is changed) or unchanged.
    """
    d = dim.select(key, *attributes, "is_current")
    j = _with_image(d, images.where(~F.col("conflict")), key, attributes)
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    per_key = (j.where(F.col("_has_image"))
               .groupBy(key).agg(
                   F.max(is_cur.cast("int")).alias("_any_current"),
                   F.max((is_cur & changed(null_safe=null_safe, attributes=attributes))
                         .cast("int")).alias("_any_changed")))
    status = (F.when(F.col("conflict"), F.lit("conflict"))
              .when(F.col("_any_current").isNull(), F.lit("new"))
              .when(F.col("_any_current") == 0, F.lit("reopened"))
              .when(F.col("_any_changed") == 1, F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return (images.select(key, "conflict").join(per_key, key, "left")
            .select(key, status.alias("status")))


def current_rows(dim: DataFrame) -> DataFrame:
    """Distinct rows flagged current (a null flag is not current)."""
    return dim.where(F.col("is_current")).distinct()


def rows_valid_on(dim: DataFrame, day: dt.date) -> DataFrame:
    """Distinct versions whose validity [start_date, end_date) covers ``day``."""
    d = F.lit(day).cast(T.DateType())
    return dim.where((F.col("start_date") <= d)
                     & (F.col("end_date").isNull() | (d < F.col("end_date")))).distinct()


def dimension_integrity(dim: DataFrame, key: str = KEY,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Keys with other than one current row, or with overlapping validity intervals.

    Exact repeated rows count once. Versions are the distinct rows of a key;
    two overlap when their half-open [start_date, end_date) intervals
    intersect (null end = open; zero-length versions overlap nothing). Sorted
    by start date (longer first on ties), a version overlaps an earlier one
    iff it starts before the greatest end among the earlier non-empty
    versions; that running maximum is a chunked scan (``running_max_before``),
    so a key with a very long history is not one task.
    """
    rows = dim.distinct()
    far = F.lit(dt.date(9999, 12, 31))
    end = F.coalesce(F.col("end_date"), far)
    epoch = F.lit(dt.date(1970, 1, 1))
    nonempty = (rows.where(F.col("start_date") < end)
                .select(key, "start_date", end.alias("_end"),
                        F.datediff(F.col("start_date"), epoch).cast("long").alias("_sd")))
    plan = plan_chunks(nonempty, "_sd", rows_per_chunk)
    scanned = running_max_before(nonempty, [key], [F.col("_sd"), F.col("_end").desc()], "_end",
                                 plan.chunk_of(F.col("_sd")))
    ov = (scanned.groupBy(key).agg(F.max(F.coalesce(F.col("start_date") < F.col("_max_before"),
                                                    F.lit(False)).cast("int")).alias("_ov")))
    cur = rows.groupBy(key).agg(
        F.sum(F.coalesce(F.col("is_current"), F.lit(False)).cast("int")).cast("bigint")
        .alias("current_rows"))
    return (cur.join(ov, key, "left")
            .select(key, "current_rows",
                    (F.coalesce(F.col("_ov"), F.lit(0)) == 1).alias("overlapping"))
            .where((F.col("current_rows") != 1) | F.col("overlapping")))


def scd_type2_days(dim: DataFrame, daily: DataFrame, key: str = KEY,
                   attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Successive type 2 loads, one per ``load_date`` of ``daily``, in a single pass.

    ``daily`` holds at most one (non-conflicting) image per key and day. Only
    current rows ever change in a type 2 load, so rows not flagged current
    pass through untouched, and so do the keys without images. For each key
    with images, its distinct current rows (with their repeat counts) are
    folded over its images in date order with ``aggregate``: a current row
    that differs from the day's image is closed that day, and when no current
    row is left the image opens a new version. Per key the fold holds one
    image per day of the batch, so its state is bounded by the batch length.
    """
    cols = [key, *attributes, "start_date", "end_date", "is_current"]
    dim = dim.select(*cols)
    touched = daily.select(key).distinct()
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    passing = dim.where(~is_cur).unionByName(
        dim.where(is_cur).join(touched, key, "left_anti").select(*cols))
    row = F.struct(*[F.col(a) for a in attributes], F.col("start_date"), F.col("end_date"),
                   F.col("is_current"), F.col("_n"))
    current = (dim.where(is_cur).join(touched, key, "left_semi")
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(key).agg(F.collect_list(row).alias("_rows")))
    images = (daily.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct(F.col("load_date"), *[F.col(a) for a in attributes]))).alias("_days")))
    empty = F.array().cast(current.schema["_rows"].dataType)
    j = images.join(current, key, "left").withColumn(
        "_rows", F.coalesce(F.col("_rows"), empty))

    def differs(r, i):
        parts = [F.coalesce(r[a] != i[a], F.lit(False)) for a in attributes]
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out

    def step(rows, i):
        closed = F.transform(rows, lambda r: F.when(
            F.coalesce(r["is_current"], F.lit(False)) & differs(r, i),
            r.withField("end_date", i["load_date"]).withField("is_current", F.lit(False)))
            .otherwise(r))
        opened = F.struct(*[i[a].alias(a) for a in attributes], i["load_date"].alias("start_date"),
                          F.lit(None).cast(T.DateType()).alias("end_date"),
                          F.lit(True).alias("is_current"), F.lit(1).cast("long").alias("_n"))
        has_current = F.exists(closed, lambda r: F.coalesce(r["is_current"], F.lit(False)))
        return F.when(has_current, closed).otherwise(F.concat(closed, F.array(opened)))

    folded = (j.select(key, F.explode(F.aggregate("_days", F.col("_rows"), step)).alias("_r"))
              .select(key, F.explode(F.array_repeat(F.col("_r"), F.col("_r._n").cast("int")))
                      .alias("_r"))
              .select(key, *[F.col("_r")[c].alias(c) for c in cols[1:]]))
    return passing.unionByName(folded)


def scd_type4_days(dim: DataFrame, daily: DataFrame, key: str = KEY,
                   attributes: Sequence[str] = ATTRIBUTES) -> tuple[DataFrame, DataFrame]:
    """Successive type 4 loads, one per ``load_date`` of ``daily``; returns (dimension, history).

    A load gives all rows of a key the same image. So only a key's first image
    meets the dimension's own rows; each later one meets the image before it,
    once for every row that the key has.
    """
    cols = [key, *attributes]
    by_day = Window.partitionBy(key).orderBy("load_date")
    images = daily.select("load_date", *cols, F.lag(F.struct(*attributes)).over(by_day).alias("_before"),
                          F.lead("load_date").over(by_day).isNull().alias("_last"))
    met = images.where("_before IS NULL").join(
        dim.select(key, F.struct(*attributes).alias("_held")), key)
    rows = dim.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    again = images.where("_before IS NOT NULL").join(rows, key, "left").withColumn(
        "_held", F.explode(F.array_repeat("_before", F.coalesce("_rows", F.lit(1)))))
    seen = met.select("load_date", *cols, "_held").unionByName(again.select("load_date", *cols, "_held"))
    old = seen.select("load_date", key, *[F.col(a).alias("s_" + a) for a in attributes],
                      *[F.col("_held")[a].alias("d_" + a) for a in attributes])
    history = old.where(changed(attributes=attributes)).select(
        key, *[F.col("d_" + a).alias(a) for a in attributes],
        F.col("load_date").cast("timestamp_ntz").alias("archive_date"))
    return scd_type1(dim, images.where("_last").select(*cols), key, attributes), history


def scd_type6_days(dim: DataFrame, daily: DataFrame, key: str = KEY, attributes: Sequence[str] = ATTRIBUTES,
                   tracked: str = "address", previous: str = "previous_address") -> DataFrame:
    """Successive type 6 loads, one per ``load_date`` of ``daily``, so that previous values chain across days.

    As in ``scd_type2_days``, only current rows of keys with images are folded
    over their images. Each changed one is closed and followed by its successor.
    """
    cols = [key, *attributes, previous, "start_date", "end_date", "is_current"]
    dim = dim.select(*cols)
    touched = daily.select(key).distinct()
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    passing = dim.where(~is_cur).unionByName(dim.where(is_cur).join(touched, key, "left_anti").select(*cols))
    held = dim.join(touched, key, "left_semi").groupBy(key).agg(
        F.collect_list(F.when(is_cur, F.struct(*cols[1:]))).alias("_rows"))
    images = daily.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("load_date", *attributes))).alias("_days"))

    def opened(image: Column, before: Column) -> Column:
        return F.struct(*[image[a].alias(a) for a in attributes], before.alias(previous),
                        image["load_date"].alias("start_date"), F.lit(None).cast("date").alias("end_date"),
                        F.lit(True).alias("is_current"))

    def step(rows: Column, image: Column) -> Column:
        def follow(row: Column) -> Column:
            differs = F.coalesce(reduce(or_, [row[a] != image[a] for a in attributes]), F.lit(False))
            closed = row.withField("end_date", image["load_date"]).withField("is_current", F.lit(False))
            return F.when(row["is_current"] & differs, F.array(closed, opened(image, row[tracked]))).otherwise(F.array(row))
        return F.flatten(F.transform(rows, follow))

    # A key without any row starts with its first image; the fold over that image leaves it as it is.
    first = F.array(opened(F.col("_days")[0], F.lit(None).cast("string")))
    folded = images.join(held, key, "left").withColumn("_rows", F.coalesce("_rows", first)) \
        .select(key, F.explode(F.aggregate("_days", F.col("_rows"), step)).alias("_r")).select(key, "_r.*")
    return passing.unionByName(folded.select(*cols))


def repaired(dim: DataFrame, key: str = KEY) -> DataFrame:
    """The dimension without overlapping versions: each ends at the latest when the next one starts.

    ``is_current`` is derived anew: a version without an end is the current
    one. Rows that differ in nothing else count once.
    """
    columns = [c for c in dim.columns if c != "is_current"]
    values = [c for c in columns if c not in (key, "start_date", "end_date")]
    following = Window.partitionBy(key).orderBy("start_date", F.asc_nulls_last("end_date"),
                                                *[F.asc_nulls_first(c) for c in values])
    end = F.least("end_date", F.lead("start_date").over(following))
    return dim.select(*columns).distinct().withColumn("end_date", end) \
        .withColumn("is_current", F.col("end_date").isNull()).select(*dim.columns).distinct()
