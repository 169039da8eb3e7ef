"""Dimension loads over many extract days against models that load one day after another."""

from __future__ import annotations

import collections
import os

import pytest

from ledgerkit.operators import scd
from ledgerkit.plans import scd_jobs
from ledgerkit.sources.tables import read_table
from tests import models
from tests.conftest import data_root

STAGING = ["customer_id", "name", "email", "address", "extracted_at"]


def rows(frame, *columns):
    return [tuple(r) for r in frame.select(*columns).collect()]


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_type4_history_equals_daily_loads(spark, base, tmp_path):
    staging = rows(read_table(spark, base, "staging_customer"), *STAGING)
    dim = rows(read_table(spark, base, "dim_customer"), *STAGING[:4])
    want = collections.Counter(models.replay_type4(dim, staging))
    for days_per_load, stop in ((3, 2), (31, None)):        # a stopped run, resumed, and one in a single pass
        run = str(tmp_path / str(days_per_load))
        if stop:
            scd_jobs.replay_type4_history(spark, base, run, stop_after=stop, days_per_load=days_per_load)
        got = scd_jobs.replay_type4_history(spark, base, run, days_per_load=days_per_load)
        assert collections.Counter((*r[:4], r[4].date()) for r in got.collect()) == want
        assert scd_jobs.replay_type4_history(spark, base, run, days_per_load=days_per_load).count() == got.count()


def test_type6_versions_chain_across_days(spark, base):
    staging = rows(read_table(spark, base, "staging_customer"), *STAGING)
    dim = rows(read_table(spark, base, "dim_customer"), *scd.SCD6_COLUMNS)
    want = collections.Counter(models.replay_type6(dim, staging))
    for days_per_load in (2, 31):
        got = scd_jobs.replay_type6(spark, base, days_per_load=days_per_load)
        assert collections.Counter(rows(got, *scd.SCD6_COLUMNS)) == want


def test_repaired_dimension_has_no_overlaps(spark, base):
    fixed = scd_jobs.repair_dimension(spark, base)
    dim = read_table(spark, base, "dim_customer")
    assert fixed.columns == dim.columns
    assert scd.repaired(fixed).exceptAll(fixed).isEmpty() and fixed.exceptAll(scd.repaired(fixed)).isEmpty()
    last = {}
    for key, start, end, current in sorted(rows(fixed, "customer_id", "start_date", "end_date", "is_current"),
                                           key=lambda r: (r[0], r[1], r[2] is None, r[2] or r[1])):
        assert current == (end is None)
        assert key not in last or last[key] is not None and last[key] <= start
        last[key] = end
    assert set(last) == {r[0] for r in rows(dim, "customer_id")}
