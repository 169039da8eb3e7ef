"""Report jobs: read the tables under ``base_dir`` and return a report frame.

Each job takes ``(spark, base_dir)``; parameters such as the as-of date have
defaults that callers can override.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions import dates
from ledgerkit.operators import calendar, reports
from ledgerkit.sources.tables import read_table
from ledgerkit.session import new_run_dir

YESTERDAY_AS_OF = dt.date(2026, 6, 15)


def _order_tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "order_headers"), read_table(spark, base_dir, "order_lines"),
            read_table(spark, base_dir, "products"), read_table(spark, base_dir, "dim_customer"))


def customer_orders_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_orders(*_order_tables(spark, base_dir))


def customer_orders_yesterday_report(spark: SparkSession, base_dir: str,
                                     as_of: dt.date = YESTERDAY_AS_OF) -> DataFrame:
    return reports.customer_orders_yesterday(*_order_tables(spark, base_dir), as_of=as_of)


def customer_orders_point_in_time_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_orders_point_in_time(*_order_tables(spark, base_dir))


def export_customer_orders_by_day(spark: SparkSession, base_dir: str,
                                  target: str | None = None) -> DataFrame:
    """Write the order report partitioned by order day, replacing any earlier export.

    The whole folder is replaced (static overwrite), so days that no longer
    have rows lose their partition. Returns the exported rows read back.
    """
    target = target or new_run_dir(spark, "customer_orders_daily_export")
    report = reports.customer_orders_by_day(*_order_tables(spark, base_dir))
    # Rebalance keeps each day's rows together but lets adaptive execution
    # split a very large day (a promotion peak) over several writers.
    (report.hint("rebalance", "order_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("order_day").parquet(target))
    return spark.read.schema(report.schema).parquet(target).select(*report.columns)


def active_products_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.active_products(read_table(spark, base_dir, "products"),
                                   read_table(spark, base_dir, "suppliers"),
                                   read_table(spark, base_dir, "categories"))


def above_average_products_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.above_average_products(read_table(spark, base_dir, "order_lines"),
                                          read_table(spark, base_dir, "products"))


def monthly_category_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_category_revenue(read_table(spark, base_dir, "order_headers"),
                                            read_table(spark, base_dir, "order_lines"),
                                            read_table(spark, base_dir, "products"))


def top_products_per_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_products_per_category(read_table(spark, base_dir, "order_lines"),
                                             read_table(spark, base_dir, "products"))


def order_counts_by_week_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.order_counts_by_week(read_table(spark, base_dir, "order_headers"),
                                        read_table(spark, base_dir, "order_lines"))


def calendar_for_order_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.calendar_for_dates(read_table(spark, base_dir, "order_headers"), "order_date")


def order_dates_mmddyyyy(spark: SparkSession, base_dir: str) -> DataFrame:
    h = read_table(spark, base_dir, "order_headers")
    return h.select("order_id", dates.format_mmddyyyy("order_date").alias("order_date_mmddyyyy"))


def order_dates_yyyymmdd(spark: SparkSession, base_dir: str) -> DataFrame:
    h = read_table(spark, base_dir, "order_headers")
    return h.select("order_id", dates.format_yyyymmdd("order_date").alias("order_date_yyyymmdd"))


def register_sql_entry_points(spark: SparkSession, base_dir: str,
                              as_of: dt.date = YESTERDAY_AS_OF) -> None:
    """Register the report views and the two date-format SQL functions in the session."""
    headers, lines, products, dim = _order_tables(spark, base_dir)
    reports.customer_orders(headers, lines, products, dim).createOrReplaceTempView("customer_orders")
    reports.customer_orders_yesterday(headers, lines, products, dim, as_of) \
        .createOrReplaceTempView("customer_orders_yesterday")
    reports.active_products(products, read_table(spark, base_dir, "suppliers"),
                            read_table(spark, base_dir, "categories")) \
        .createOrReplaceTempView("active_products")
    headers.createOrReplaceTempView("order_headers")
    dates.register_sql_functions(spark)


def order_dates_through_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both date formats of every order, computed through the registered SQL functions."""
    register_sql_entry_points(spark, base_dir)
    return spark.sql("SELECT order_id, format_mmddyyyy(order_date) AS mmddyyyy, "
                     "format_yyyymmdd(order_date) AS yyyymmdd FROM order_headers")


def single_order_lines(spark: SparkSession, base_dir: str, order_id: int = 100000007) -> DataFrame:
    """All lines of one order; the filter reaches the Parquet scan."""
    return read_table(spark, base_dir, "order_lines").where(F.col("order_id") == F.lit(order_id))


def approx_hot_products_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hot_products(read_table(spark, base_dir, "order_actions"))


def approx_distinct_customers_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_customers_per_day(read_table(spark, base_dir, "order_headers"))


def approx_line_total_quantiles_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.line_total_quantiles(read_table(spark, base_dir, "order_lines"),
                                        read_table(spark, base_dir, "products"))


def customer_order_totals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_order_totals(*_order_tables(spark, base_dir))


def products_bought_together_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.products_bought_together(read_table(spark, base_dir, "order_lines"))
