"""Streaming jobs: each reads one table of ``base_dir`` as a file stream, runs it
until the source is drained, and returns the table the stream keeps.

``max_files_per_trigger`` sets how many source files one micro-batch takes;
the results do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import orders
from ledgerkit.session import new_run_dir
from ledgerkit.sources.tables import SCHEMAS, read_table, stream_table
from ledgerkit.streaming import dimension_streams, order_streams


def _empty(spark: SparkSession, table: str) -> DataFrame:
    """No rows, with the declared columns of ``table``."""
    return spark.createDataFrame([], SCHEMAS[table])


def validation_from_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "actions_stream_validation")
    stream = stream_table(spark, base_dir, "order_actions", max_files_per_trigger)
    ledger = order_streams.validate_stream(spark, stream, root)
    return order_streams.committed_rows(
        ledger, "quarantine", ["seq", "action", "reason"],
        lambda: orders.validate_actions(_empty(spark, "order_actions"))[1])


def placement_from_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "placement_stream")
    products = read_table(spark, base_dir, "products")
    stream = stream_table(spark, base_dir, "order_actions", max_files_per_trigger)
    ledger = order_streams.placement_stream(spark, stream, products, root)
    columns = ["seq", "order_id", "product_id", "status", "message", "return_code",
               "stock_after", "below_reorder"]
    return order_streams.committed_rows(
        ledger, "outcomes", columns,
        lambda: orders.place_outcomes(
            orders.place_decisions(_empty(spark, "order_actions"), products), products))


def customer_orders_from_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "customer_orders_stream")
    stream = stream_table(spark, base_dir, "order_lines", max_files_per_trigger)
    return order_streams.customer_orders_stream(
        spark, stream, read_table(spark, base_dir, "order_headers"),
        read_table(spark, base_dir, "products"), read_table(spark, base_dir, "dim_customer"), root)


def customer_orders_from_two_streams(spark: SparkSession, base_dir: str, root: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The customer order report while headers and lines both arrive, in either order and by any delay.

    A row is published once both are there. The stream's state keeps every
    header and line, as a match may come at any time.
    """
    root = root or new_run_dir(spark, "customer_orders_two_streams")
    headers, lines = (stream_table(spark, base_dir, name, max_files_per_trigger) for name in ("order_headers", "order_lines"))
    return order_streams.customer_orders_stream(
        spark, lines, headers, read_table(spark, base_dir, "products"), read_table(spark, base_dir, "dim_customer"), root)


def change_requests_from_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                                max_files_per_trigger: int | None = None,
                                compact_every: int = 50) -> DataFrame:
    root = root or new_run_dir(spark, "change_requests_stream")
    allotments = read_table(spark, base_dir, "subject_allotments")
    stream = stream_table(spark, base_dir, "subject_requests", max_files_per_trigger)
    ledger = dimension_streams.change_request_stream(spark, stream, allotments, root,
                                                     compact_every=compact_every)
    return dimension_streams.read_state(
        spark, ledger, allotments.select("student_id", "subject_id", "is_valid"), "student_id")


def upsert_from_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None,
                       compact_every: int = 50) -> DataFrame:
    root = root or new_run_dir(spark, "staging_stream_upsert")
    dim = read_table(spark, base_dir, "dim_customer")
    stream = stream_table(spark, base_dir, "staging_customer", max_files_per_trigger)
    ledger = dimension_streams.upsert_stream(spark, stream, dim, root, compact_every=compact_every)
    return dimension_streams.read_state(
        spark, ledger, dim.select("customer_id", "name", "email", "address"), "customer_id")


def type2_from_stream(spark: SparkSession, base_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None,
                      compact_every: int = 50) -> DataFrame:
    root = root or new_run_dir(spark, "staging_stream_scd2")
    dim = read_table(spark, base_dir, "dim_customer")
    stream = stream_table(spark, base_dir, "staging_customer", max_files_per_trigger)
    ledger = dimension_streams.type2_stream(spark, stream, dim, root, compact_every=compact_every)
    return dimension_streams.finish_type2_stream(spark, ledger, dim)
