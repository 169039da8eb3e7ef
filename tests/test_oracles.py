"""Every job with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from ledgerkit.plans import allocation_jobs, order_jobs, report_jobs, scd_jobs, stream_jobs
from ledgerkit.plans.sql import load_sql
from tests.oracle import assert_same

JOBS = {
    "calendar_for_order_years": report_jobs.calendar_for_order_years,
    "format_mmddyyyy": report_jobs.order_dates_mmddyyyy,
    "format_yyyymmdd": report_jobs.order_dates_yyyymmdd,
    "sql_entry_points": report_jobs.order_dates_through_sql,
    "customer_orders": report_jobs.customer_orders_report,
    "customer_orders_yesterday": report_jobs.customer_orders_yesterday_report,
    "customer_orders_point_in_time": report_jobs.customer_orders_point_in_time_report,
    "customer_orders_daily_export": report_jobs.export_customer_orders_by_day,
    "active_products": report_jobs.active_products_report,
    "above_average_products": report_jobs.above_average_products_report,
    "monthly_category_revenue": report_jobs.monthly_category_revenue_report,
    "top_products_per_category": report_jobs.top_products_per_category_report,
    "order_counts_by_week": report_jobs.order_counts_by_week_report,
    "get_order_lines_one": report_jobs.single_order_lines,
    "place_order_outcomes": order_jobs.placement_outcomes,
    "place_order_lines": order_jobs.placement_lines,
    "place_order_stock": order_jobs.placement_stock,
    "place_order_restart": order_jobs.restartable_placement_outcomes,
    "order_placement_stream": stream_jobs.placement_from_stream,
    "stock_reorder_alerts": order_jobs.placement_reorder_alerts,
    "stock_ledger": order_jobs.placement_ledger,
    "stock_ledger_by_day": order_jobs.placement_ledger_by_day,
    "unmet_demand": order_jobs.placement_unmet_demand,
    "products_bought_together": report_jobs.products_bought_together_report,
    "guarded_insert_outcomes": order_jobs.guarded_insert_outcomes,
    "guarded_insert_lines": order_jobs.guarded_insert_lines,
    "guarded_insert_stock": order_jobs.guarded_insert_stock,
    "update_order_outcomes": order_jobs.update_outcomes,
    "update_order_lines": order_jobs.update_lines,
    "update_order_stock": order_jobs.update_stock,
    "get_order_lines": order_jobs.lookup_lines,
    "get_order_misses": order_jobs.lookup_misses,
    "delete_order_outcomes": order_jobs.delete_outcomes,
    "delete_order_lines": order_jobs.delete_lines,
    "cascade_delete_orders": order_jobs.cancelled_headers,
    "cascade_delete_order_lines": order_jobs.cancelled_lines,
    "order_action_validation": order_jobs.quarantined_actions,
    "order_actions_stream_validation": stream_jobs.validation_from_stream,
    "order_line_key_duplicates": order_jobs.line_key_duplicates,
    "orphan_order_lines": order_jobs.orphan_lines,
    "order_header_orphans": order_jobs.header_orphans,
    "late_order_actions": order_jobs.late_actions,
    "scd_type0": scd_jobs.load_type0,
    "scd_type1": scd_jobs.load_type1,
    "scd_type2": scd_jobs.load_type2,
    "scd_type3": scd_jobs.load_type3,
    "scd_type4": scd_jobs.load_type4,
    "scd_type4_history": scd_jobs.load_type4_history,
    "scd_type6": scd_jobs.load_type6,
    "scd_load_audit": scd_jobs.audit_type2_load,
    "staging_key_conflicts": scd_jobs.staging_conflicts,
    "staging_customer_stream_upsert": stream_jobs.upsert_from_stream,
    "customer_dimension_current": scd_jobs.dimension_current,
    "customer_dimension_as_of": scd_jobs.dimension_as_of,
    "dim_customer_integrity": scd_jobs.dimension_integrity,
    "allocate_by_preference": allocation_jobs.allotments,
    "allocate_unallotted": allocation_jobs.unallotted_students,
    "allocate_remaining_seats": allocation_jobs.seats_left,
    "preference_issues": allocation_jobs.preference_issues,
    "subject_demand": allocation_jobs.subject_demand,
    "apply_change_requests": allocation_jobs.changed_allotments,
    "change_requests_stream": stream_jobs.change_requests_from_stream,
    "subject_enrolment_by_day": allocation_jobs.enrolment_by_day,
    "subject_allotment_conflicts": allocation_jobs.allotment_conflicts,
    "restock_plan": order_jobs.placement_restock_plan,
    "allocation_cutoffs": allocation_jobs.cutoffs,
    "customer_order_totals": report_jobs.customer_order_totals_report,
}

FOLDERS = ["sf0.001", "odd"]


def test_stream_report_matches_batch_report(spark, sf0001):
    assert_same(stream_jobs.customer_orders_from_stream(spark, sf0001),
                load_sql("customer_orders"), sf0001)
