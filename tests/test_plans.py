"""Physical plan checks: filters reach the Parquet scan, top-k is cut before its
shuffle, and report plans hold no row-at-a-time Python UDF or pairwise join."""

from __future__ import annotations

import pytest

from ledgerkit.plans import report_jobs, scd_jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_yesterday_filter_reaches_scan(spark, sf0001, capsys):
    text = plan_text(report_jobs.customer_orders_yesterday_report(spark, sf0001), capsys)
    assert "GreaterThanOrEqual(order_date,2026-06-14T00:00)" in text
    assert "LessThan(order_date,2026-06-15T00:00)" in text


def test_single_order_filter_reaches_scan(spark, sf0001, capsys):
    text = plan_text(report_jobs.single_order_lines(spark, sf0001), capsys)
    assert "EqualTo(order_id,100000007)" in text


def test_report_reads_only_needed_columns(spark, sf0001, capsys):
    text = plan_text(report_jobs.customer_orders_report(spark, sf0001), capsys)
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(19,4)>" in text
    assert "discount" not in text


def test_top_k_is_limited_before_shuffle(spark, sf0001, capsys):
    text = plan_text(report_jobs.top_products_per_category_report(spark, sf0001), capsys)
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [
    report_jobs.customer_orders_report, report_jobs.customer_orders_point_in_time_report,
    report_jobs.monthly_category_revenue_report, report_jobs.above_average_products_report,
    report_jobs.order_counts_by_week_report, report_jobs.approx_line_total_quantiles_report,
    scd_jobs.audit_type2_load, scd_jobs.dimension_integrity])
def test_no_python_udf_or_pairwise_join(spark, sf0001, capsys, job):
    text = plan_text(job(spark, sf0001), capsys)
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
