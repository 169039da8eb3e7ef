"""Subject allocation and change-request jobs.

The allocation writes allotments, unallotted students and remaining seats
together as one new snapshot set; the newest committed set replaces the
earlier outputs, nothing is appended to them. The change-request job writes
the new allotment table to a new folder; requests are not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import allocation, change_requests
from ledgerkit.sources import snapshots
from ledgerkit.sources.tables import read_table
from ledgerkit.session import new_run_dir


def run_allocation(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    students = read_table(spark, base_dir, "students")
    subjects = read_table(spark, base_dir, "subjects")
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "allocation"))
    allotted = snap.write("allotments", allocation.allocate(spark, students, subjects))
    snap.write("unallotted", allocation.unallotted(students, allotted))
    snap.write("remaining_seats", allocation.remaining_seats(subjects, allotted))
    return snap.commit({"job": "allocation"})


def allotments(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_allocation(spark, base_dir), "allotments")


def unallotted_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_allocation(spark, base_dir), "unallotted")


def seats_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_allocation(spark, base_dir), "remaining_seats")


def preference_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.preference_issues(read_table(spark, base_dir, "students"),
                                        read_table(spark, base_dir, "subjects"))


def subject_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocation.subject_demand(read_table(spark, base_dir, "students"),
                                     read_table(spark, base_dir, "subjects"))


def run_change_requests(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    allotted = read_table(spark, base_dir, "subject_allotments")
    requests = read_table(spark, base_dir, "subject_requests")
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "change_requests"))
    snap.write("subject_allotments", change_requests.apply_change_requests(allotted, requests))
    return snap.commit({"job": "change_requests"})


def changed_allotments(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_change_requests(spark, base_dir),
                                   "subject_allotments")


def enrolment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_requests.enrolment_by_day(read_table(spark, base_dir, "subject_allotments"),
                                            read_table(spark, base_dir, "subject_requests"))


def allotment_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return change_requests.allotment_conflicts(read_table(spark, base_dir, "subject_allotments"))


def cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_allocation(spark, base_dir)
    return allocation.allocation_cutoffs(read_table(spark, base_dir, "students"),
                                         read_table(spark, base_dir, "subjects"),
                                         snapshots.read_snapshot(spark, folder, "allotments"))
