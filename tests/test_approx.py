"""Approximate reports against exact brute-force results, within their error bounds."""

from __future__ import annotations

import os

import pytest

from ledgerkit.plans import report_jobs
from tests.conftest import data_root
from tests.oracle import duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_products_within_bounds(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {r.product_id: r.share for r in report_jobs.approx_hot_products_report(spark, base).collect()}
    _, rows = duck_rows("SELECT product_id, count(*)::DOUBLE / sum(count(*)) OVER () FROM order_actions "
                        "WHERE action = 'place' AND product_id IS NOT NULL GROUP BY 1", base)
    exact = dict(rows)
    assert all(p in got for p, s in exact.items() if s >= 0.01)
    assert all(exact[p] >= 0.005 and abs(exact[p] - s) <= 0.001 for p, s in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_bounds(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {r.order_day: r.distinct_customers
           for r in report_jobs.approx_distinct_customers_report(spark, base).collect()}
    _, rows = duck_rows("SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) "
                        "FROM order_headers GROUP BY 1", base)
    exact = dict(rows)
    assert set(got) == set(exact)
    errors = [abs(got[d] - n) / n if n else float(got[d] != 0) for d, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_total_quantiles_within_rank_bounds(spark, folder):
    base = os.path.join(data_root(), folder)
    got = {r.category_id: r for r in report_jobs.approx_line_total_quantiles_report(spark, base).collect()}
    _, rows = duck_rows("SELECT p.category_id, CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price AS DOUBLE) "
                        "FROM order_lines l JOIN products p ON p.product_id = l.product_id "
                        "WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL", base)
    groups: dict = {}
    for cat, total in rows:
        groups.setdefault(cat, []).append(total)
    assert set(got) == set(groups)
    for cat, totals in groups.items():
        totals.sort()
        n = len(totals)
        assert got[cat].lines == n
        for q, value in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            lo = sum(t < value for t in totals)
            hi = sum(t <= value for t in totals)
            target = q * n
            assert value in totals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q)
