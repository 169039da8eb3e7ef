"""Subject allocation by merit and preference under seat limits, and its checks.

Students are served one at a time by gpa descending (null last), ties by
lower student id; each gets the first of their first five choices that
exists and still has a seat. Because every subject ranks students the same
way, that serial outcome equals student-proposing deferred acceptance, which
runs in bulk rounds:

1. Each student proposes to their best remaining candidate subject.
2. A subject with more proposals than seats keeps its best ``seats``
   proposers; its cutoff is the last of them. Every candidate (proposing or
   not) ranked after the cutoff is dropped: a subject's cutoff only rises.
3. Repeat until no subject is over its seats; the proposals are the answer.

The cutoff of a subject is found without sorting all its proposals: counts
per (subject, gpa) come from a partial aggregate, a running count over that
small table finds the gpa level that straddles the seat count, the same is
done over id ranges inside that level, and only the proposers of one id
range are ranked. So a subject wanted by every student, even with all gpas
tied, does not put its proposals into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.session import materialize

MAX_RANKS = 5


def first_ranks(choices: Column, ranks: int = MAX_RANKS) -> Column:
    """The first ``ranks`` elements of a choice list (null list gives an empty one)."""
    return F.slice(F.coalesce(choices, F.array().cast("array<string>")), 1, ranks)


def _priority(gpa: Column, student_id: Column) -> list[Column]:
    """Sort key parts, smaller is served first: known gpa first, higher gpa, lower id."""
    return [gpa.isNull().alias("_p_null"), F.coalesce(-gpa, F.lit(0)).alias("_p_gpa"),
            student_id.alias("_p_id")]


def candidates(students: DataFrame, subjects: DataFrame) -> DataFrame:
    """(student, subject, rank) for ranked choices of existing subjects that have seats.

    A subject listed twice keeps its best rank. Carries the priority columns.
    """
    ranked = students.select(
        "student_id", *_priority(F.col("gpa"), F.col("student_id")),
        F.posexplode(first_ranks(F.col("choices"))).alias("_pos", "subject_id"))
    seats = subjects.where(F.col("remaining_seats") > 0).select("subject_id", "remaining_seats")
    return (ranked.where(F.col("subject_id").isNotNull())
            .join(seats, "subject_id")
            .groupBy("student_id", "_p_null", "_p_gpa", "_p_id", "subject_id", "remaining_seats")
            .agg(F.min("_pos").alias("rank")))


def _best_proposals(cands: DataFrame) -> DataFrame:
    """Each student's candidate of lowest rank."""
    rest = [c for c in cands.columns if c not in ("student_id", "rank")]
    return (cands.groupBy("student_id").agg(F.min(F.struct("rank", *rest)).alias("_best"))
            .select("student_id", "_best.*"))


def _still_open(cands: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The candidates that no cutoff rejects."""
    return (cands.join(cutoffs.select("subject_id", "_cutoff.*"), "subject_id", "left")
            .where(F.col("_c_id").isNull() | ~_after_cutoff()).select(cands.columns))


def _boundary(counts: DataFrame, group: list[str], order: list[str], need: str) -> DataFrame:
    """Per group, the row of ``counts`` (ordered by ``order``) holding the ``need``-th item.

    ``counts`` has one row per (group, order...) with ``_n`` items; returns
    the group, the order columns of that row and ``_need`` = the position of
    the item inside it. The table is small (one row per distinct level).
    """
    upto = (Window.partitionBy(*group).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.withColumn("_run", F.sum("_n").over(upto))
              .withColumn("_before", F.col("_run") - F.col("_n")))
    hit = ranked.where((F.col("_before") < F.col(need)) & (F.col("_run") >= F.col(need)))
    return hit.select(*group, *order, (F.col(need) - F.col("_before")).alias("_need"))


def _cutoffs(proposals: DataFrame, id_buckets: int = 1024) -> DataFrame:
    """Per over-full subject: the priority of the last proposer that keeps a seat.

    Two histogram levels keep every sort small: proposals are counted per
    (subject, gpa level) to find the level that holds the last seat, then the
    proposers of that level are counted per id range to find the range that
    holds it, and only that range is ranked by id.
    """
    level = ["subject_id", "_p_null", "_p_gpa"]
    counts = proposals.groupBy(*level, "remaining_seats").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("subject_id").agg(F.sum("_n").alias("_total"))
    over = counts.join(totals, "subject_id").where(F.col("_total") > F.col("remaining_seats"))
    at_gpa = _boundary(over, ["subject_id"], ["_p_null", "_p_gpa"], "remaining_seats")
    tied = proposals.join(at_gpa, level)
    span = tied.groupBy(*level).agg(F.min("_p_id").alias("_lo"), F.max("_p_id").alias("_hi"))
    width = F.greatest(F.lit(1), F.floor((F.col("_hi") - F.col("_lo")) / F.lit(id_buckets)) + 1)
    tied = (tied.join(span, level)
            .withColumn("_idb", F.floor((F.col("_p_id") - F.col("_lo")) / width)))
    by_range = tied.groupBy(*level, "_idb", "_need").agg(F.count(F.lit(1)).alias("_n"))
    at_range = _boundary(by_range.withColumnRenamed("_need", "_need_level"), level, ["_idb"],
                         "_need_level")
    last = tied.drop("_need").join(at_range, [*level, "_idb"])
    by_id = Window.partitionBy(*level, "_idb").orderBy("_p_id")
    return (last.withColumn("_r", F.row_number().over(by_id))
            .where(F.col("_r") == F.col("_need"))
            .select("subject_id", F.col("_p_null").alias("_c_null"),
                    F.col("_p_gpa").alias("_c_gpa"), F.col("_p_id").alias("_c_id")))


def _after_cutoff() -> Column:
    """True when the candidate's priority is strictly after the cutoff's."""
    return ((F.col("_p_null") > F.col("_c_null"))
            | ((F.col("_p_null") == F.col("_c_null")) & (F.col("_p_gpa") > F.col("_c_gpa")))
            | ((F.col("_p_null") == F.col("_c_null")) & (F.col("_p_gpa") == F.col("_c_gpa"))
               & (F.col("_p_id") > F.col("_c_id"))))


def allocate(spark: SparkSession, students: DataFrame, subjects: DataFrame) -> DataFrame:
    """(student_id, subject_id) of every allotted student.

    The candidates are written once. A round writes only the cutoffs, at most one row per
    subject, so the plan does not grow with the number of rounds and a lost executor
    recomputes one round only.
    """
    cands = materialize(candidates(students, subjects), "allocation-candidates")
    proposals, known = _best_proposals(cands), None
    while True:                                          # every round rejects a candidate or ends
        found = _cutoffs(proposals).select(
            "subject_id", F.struct("_c_null", "_c_gpa", "_c_id").alias("_cutoff"), F.lit(True).alias("_new"))
        both = found if known is None else found.unionByName(known.withColumn("_new", F.lit(False)))
        # Cutoffs only rise, so a subject's latest one is the smallest priority.
        known = materialize(both.groupBy("subject_id").agg(
            F.min("_cutoff").alias("_cutoff"), F.max("_new").alias("_new")), "allocation-cutoffs")
        if known.where("_new").isEmpty():
            return proposals.select("student_id", "subject_id")
        proposals = _best_proposals(_still_open(cands, known))


def unallotted(students: DataFrame, allotments: DataFrame) -> DataFrame:
    return students.select("student_id").join(allotments, "student_id", "left_anti")


def remaining_seats(subjects: DataFrame, allotments: DataFrame) -> DataFrame:
    taken = allotments.groupBy("subject_id").agg(F.count(F.lit(1)).alias("_taken"))
    j = subjects.join(taken, "subject_id", "left")
    return j.select("subject_id", "subject_name",
                    (F.col("remaining_seats") - F.coalesce(F.col("_taken"), F.lit(0)))
                    .cast("int").alias("remaining_seats"))


def preference_issues(students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per student with an issue: blank, unknown, repeated and ignored choices."""
    first5 = first_ranks(F.col("choices"))
    known = F.filter(first5, lambda x: x.isNotNull())
    base = students.where(F.size(F.coalesce(F.col("choices"), F.array())) > 0).select(
        "student_id",
        F.size(F.filter(first5, lambda x: x.isNull())).cast("int").alias("blank_ranks"),
        (F.size(known) - F.size(F.array_distinct(known))).cast("int").alias("repeated_subjects"),
        F.greatest(F.size("choices") - MAX_RANKS, F.lit(0)).cast("int").alias("ignored_choices"),
        known.alias("_known"))
    ids = subjects.select("subject_id").distinct().withColumn("_exists", F.lit(True))
    unknown = (base.select("student_id", F.explode("_known").alias("subject_id"))
               .join(ids, "subject_id", "left").where(F.col("_exists").isNull())
               .groupBy("student_id").agg(F.count(F.lit(1)).cast("int").alias("unknown_subjects")))
    out = base.join(unknown, "student_id", "left").select(
        "student_id", "blank_ranks",
        F.coalesce(F.col("unknown_subjects"), F.lit(0)).alias("unknown_subjects"),
        "repeated_subjects", "ignored_choices")
    return out.where((F.col("blank_ranks") + F.col("unknown_subjects")
                      + F.col("repeated_subjects") + F.col("ignored_choices")) > 0)


def subject_demand(students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Seats against first-choice and any-rank demand per subject."""
    first5 = first_ranks(F.col("choices"))
    listed = (students.select(F.explode(F.array_distinct(
        F.filter(first5, lambda x: x.isNotNull()))).alias("subject_id"))
        .groupBy("subject_id").agg(F.count(F.lit(1)).alias("any_rank")))
    first = (students.select(F.try_element_at(first5, F.lit(1)).alias("subject_id"))
             .where(F.col("subject_id").isNotNull())
             .groupBy("subject_id").agg(F.count(F.lit(1)).alias("first_choice")))
    j = subjects.select("subject_id", "remaining_seats").join(first, "subject_id", "left") \
        .join(listed, "subject_id", "left")
    return j.select("subject_id", "remaining_seats",
                    F.coalesce(F.col("first_choice"), F.lit(0)).cast("bigint").alias("first_choice"),
                    F.coalesce(F.col("any_rank"), F.lit(0)).cast("bigint").alias("any_rank"))


def allocation_cutoffs(students: DataFrame, subjects: DataFrame, allotments: DataFrame) -> DataFrame:
    """Per subject: seats before the run, students allotted, and the last student let in.

    The last student is the allotted one served last (lowest gpa, null last,
    then highest id); their gpa is the subject's effective cutoff.
    """
    a = allotments.join(students.select("student_id", "gpa"), "student_id")
    worst = F.struct(F.col("gpa").isNull(), F.coalesce(-F.col("gpa"), F.lit(0)),
                     F.col("student_id"), F.col("gpa").alias("gpa"))
    per = a.groupBy("subject_id").agg(F.count(F.lit(1)).alias("allotted"),
                                      F.max(worst).alias("_last"))
    return (subjects.join(per, "subject_id", "left")
            .select("subject_id", "subject_name", F.col("remaining_seats").alias("seats_before"),
                    F.coalesce(F.col("allotted"), F.lit(0)).cast("bigint").alias("allotted"),
                    F.col("_last.student_id").alias("last_student_id"),
                    F.col("_last.gpa").alias("last_gpa")))
