"""Subject change requests applied to the allotment table, keeping history.

Per student (exact text), requests apply in order of request time, ties by
subject id; exact re-sent requests count once and requests without a subject
are ignored. A request takes effect unless every active (valid) row already
holds its subject. After the first request the active subject is always the
previous request's subject, so a later request takes effect exactly when it
names a different subject than the request before it. Each effective request
adds a row; only a student's last effective request stays valid, and the
student's originally valid rows become invalid. Rows with a null flag are
left alone.

The previous request per student comes from ``previous_value``, which splits
a busy student's requests over time-range chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import wall_clock_micros
from ledgerkit.operators.scan import DEFAULT_ROWS_PER_CHUNK, plan_chunks, previous_value
from ledgerkit.session import stored

ALLOTMENT_COLUMNS = ["student_id", "subject_id", "is_valid"]


def effective_requests(allotments: DataFrame, requests: DataFrame,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The requests that take effect. They are written once, so that later steps start from few rows."""
    reqs = (requests.where(F.col("subject_id").isNotNull())
            .select("student_id", "subject_id", "requested_at").distinct()
            .withColumn("_t", wall_clock_micros("requested_at")))
    plan = plan_chunks(reqs, "_t", rows_per_chunk)
    lagged = previous_value(reqs, ["student_id"], ["_t", "subject_id"], "subject_id",
                            plan.chunk_of(F.col("_t")))
    active = (allotments.where(F.col("is_valid"))
              .groupBy("student_id").agg(
                  F.count(F.lit(1)).alias("_n_active"),
                  F.sum(F.col("subject_id").isNull().cast("int")).alias("_n_null"),
                  F.min("subject_id").alias("_min_s"), F.max("subject_id").alias("_max_s")))
    j = lagged.join(active, "student_id", "left")
    all_same = ((F.coalesce(F.col("_n_active"), F.lit(0)) > 0) & (F.col("_n_null") == 0)
                & (F.col("_min_s") == F.col("subject_id")) & (F.col("_max_s") == F.col("subject_id")))
    effective = F.when(F.col("_has_prev"), F.col("subject_id") != F.col("_prev")) \
        .otherwise(~F.coalesce(all_same, F.lit(False)))
    return stored(j.where(effective).select("student_id", "subject_id", "requested_at"), "effective-requests")


def _with_last(eff: DataFrame) -> DataFrame:
    """Effective requests with ``is_last`` marking each student's final one."""
    last = eff.groupBy("student_id").agg(
        F.max(F.struct("requested_at", "subject_id")).alias("_last"))
    return (eff.join(last, "student_id")
            .withColumn("is_last", F.struct("requested_at", "subject_id") == F.col("_last"))
            .drop("_last"))


def apply_change_requests(allotments: DataFrame, requests: DataFrame,
                          rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """All allotment rows with their validity after the requests, plus the added rows."""
    eff = _with_last(effective_requests(allotments, requests, rows_per_chunk))
    movers = eff.where("is_last").select("student_id").withColumn("_moved", F.lit(True))
    kept = (allotments.join(movers, "student_id", "left")
            .select("student_id", "subject_id",
                    F.when(F.col("is_valid") & F.col("_moved").isNotNull(), F.lit(False))
                    .otherwise(F.col("is_valid")).alias("is_valid")))
    added = eff.select("student_id", "subject_id", F.col("is_last").alias("is_valid"))
    return kept.unionByName(added)


def enrolment_by_day(allotments: DataFrame, requests: DataFrame,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Students who joined and left each subject per day of requests, and those enrolled at its end.

    A student holds the subjects of their valid rows, each once. Only days on
    which a subject gained or lost students have a row; changes undone within
    the day do not count.
    """
    held = (allotments.where(F.col("is_valid") & F.col("subject_id").isNotNull())
            .select("student_id", "subject_id").distinct())
    by_day = Window.partitionBy("student_id").orderBy("enrolment_day")       # one row per day
    ends = (effective_requests(allotments, requests, rows_per_chunk)
            .groupBy("student_id", F.to_date("requested_at").alias("enrolment_day"))
            .agg(F.max(F.struct("requested_at", "subject_id"))["subject_id"].alias("subject_id"))
            .withColumn("_before", F.lag("subject_id").over(by_day)))
    at_first = held.groupBy("student_id").agg(F.collect_list("subject_id").alias("_held"))
    none = F.array().cast("array<string>")
    before = F.when(F.col("_before").isNotNull(), F.array("_before")).otherwise(F.coalesce("_held", none))
    own = F.array("subject_id")
    change = lambda subjects, by: F.transform(subjects, lambda s: F.struct(s.alias("subject_id"), F.lit(by).alias("_change")))
    moves = ends.join(at_first, "student_id", "left").select("enrolment_day", F.inline(F.concat(
        change(F.array_except(own, before), 1), change(F.array_except(before, own), -1))))
    days = moves.groupBy("subject_id", "enrolment_day").agg(
        F.count_if(F.col("_change") > 0).alias("joined"), F.count_if(F.col("_change") < 0).alias("departed"))
    opening = held.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_opening"))
    so_far = Window.partitionBy("subject_id").orderBy("enrolment_day")       # one row per day
    enrolled = F.coalesce("_opening", F.lit(0)) + F.sum(F.col("joined") - F.col("departed")).over(so_far)
    return (days.join(opening, "subject_id", "left")
            .select("subject_id", "enrolment_day", "joined", "departed", enrolled.alias("enrolled")))


def allotment_conflicts(allotments: DataFrame) -> DataFrame:
    """Students holding two or more valid rows (exact repeats counted separately)."""
    return (allotments.where(F.col("is_valid")).groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("valid_rows"))
            .where(F.col("valid_rows") >= 2))
