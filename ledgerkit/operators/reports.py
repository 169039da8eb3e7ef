"""Sales reports: the customer order report and its variants, product and staff reports.

All are declarative joins and aggregations. Dimension tables carry no
broadcast hints: Spark broadcasts them within its size limit; beyond it, it
shuffles, and adaptive execution splits hot keys such as a best-selling product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.dates import wall_clock_literal, week_of_year
from ledgerkit.session import materialize

REPORT_COLUMNS = ["company_name", "order_id", "order_date", "product_id", "product_name",
                  "quantity", "unit_price", "total_price"]


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Exact quantity times price: int x decimal(19,4) gives decimal(30,4); null if either is null."""
    return quantity * unit_price


def current_customers(dim_customer: DataFrame) -> DataFrame:
    """Customer names from the dimension rows flagged current (a null flag is not current)."""
    return (dim_customer.where(F.col("is_current"))
            .select("customer_id", F.col("name").alias("company_name")))


def _report(lines: DataFrame, headers_with_customer: DataFrame, products: DataFrame,
            extra: list[Column] | None = None) -> DataFrame:
    products = products.select("product_id", "product_name")
    joined = (lines.select("order_id", "product_id", "quantity", "unit_price")
              .join(headers_with_customer, "order_id")
              .join(products, "product_id"))
    return joined.select(
        "company_name", "order_id", "order_date", "product_id", "product_name",
        "quantity", "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("total_price"),
        *(extra or []))


def customer_orders(headers: DataFrame, lines: DataFrame, products: DataFrame,
                    dim_customer: DataFrame) -> DataFrame:
    """Every order line with its customer's company name, product name and line total.

    Inner joins throughout: lines without a header, products or a current
    customer row drop out; several current rows repeat the line. The discount
    is not applied to the total.
    """
    hc = (headers.select("order_id", "customer_id", "order_date")
          .join(current_customers(dim_customer), "customer_id"))
    return _report(lines, hc, products)


def orders_on_day(headers: DataFrame, day: dt.date) -> DataFrame:
    """Headers dated on calendar ``day``; a range on the timestamp so it reaches the Parquet scan."""
    start = dt.datetime(day.year, day.month, day.day)
    end = start + dt.timedelta(days=1)
    return headers.where((F.col("order_date") >= wall_clock_literal(start))
                         & (F.col("order_date") < wall_clock_literal(end)))


def customer_orders_yesterday(headers: DataFrame, lines: DataFrame, products: DataFrame,
                              dim_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """The customer order report for the calendar day before ``as_of`` (not the last 24 hours)."""
    day = as_of - dt.timedelta(days=1)
    return customer_orders(orders_on_day(headers, day), lines, products, dim_customer)


def customer_orders_by_day(headers: DataFrame, lines: DataFrame, products: DataFrame,
                           dim_customer: DataFrame) -> DataFrame:
    """The customer order report with ``order_day``, the calendar date of the order."""
    report = customer_orders(headers, lines, products, dim_customer)
    return report.withColumn("order_day", F.to_date("order_date"))


def customer_orders_point_in_time(headers: DataFrame, lines: DataFrame, products: DataFrame,
                                  dim_customer: DataFrame) -> DataFrame:
    """The order report naming each customer as the dimension version valid on the order day.

    A version is valid on day d when ``start_date <= d`` and (``end_date`` is
    null or ``d < end_date``), whatever its current flag says.
    """
    versions = dim_customer.select(
        F.col("customer_id").alias("v_customer_id"), F.col("name").alias("company_name"),
        F.col("start_date").alias("version_start_date"), F.col("end_date").alias("v_end"))
    h = headers.select("order_id", "customer_id", "order_date",
                       F.to_date("order_date").alias("order_day"))
    cond = ((h.customer_id == versions.v_customer_id)
            & (versions.version_start_date <= h.order_day)
            & (versions.v_end.isNull() | (h.order_day < versions.v_end)))
    hc = h.join(versions, cond).select("order_id", "order_date", "company_name",
                                       "version_start_date")
    return _report(lines, hc, products, extra=[F.col("version_start_date")])


def active_products(products: DataFrame, suppliers: DataFrame, categories: DataFrame) -> DataFrame:
    """Products not discontinued (a null flag drops out), with supplier and category names."""
    s = suppliers.select("supplier_id", "company_name")
    c = categories.select("category_id", "category_name")
    return (products.where(~F.col("discontinued"))
            .join(s, "supplier_id").join(c, "category_id")
            .select("product_id", "product_name", "quantity_per_unit", "unit_price",
                    "company_name", "category_name"))


def above_average_groups(rows: DataFrame, group_col: str, value_col: str,
                         avg_type: T.DecimalType) -> DataFrame:
    """Groups whose mean of ``value_col`` is strictly above the mean over all rows.

    One pass over the input: per group the mean, the sum and non-null count
    of the value, and the row count. These per-group stats (one row per
    group) are checkpointed; the overall mean is derived from their sums as a
    single value and each group is compared with it. Means are compared after
    rounding half up to ``avg_type``. Output: group_col, average, rows (null
    values included in the count).
    """
    stats = materialize(rows.groupBy(group_col).agg(
        F.avg(value_col).cast(avg_type).alias("average"),
        F.sum(value_col).alias("_sum"),
        F.count(value_col).alias("_n"),
        F.count(F.lit(1)).alias("rows")), "group-stats")
    # A narrow numerator keeps 14 decimals in Spark's decimal division before
    # the half-up rounding to the output scale.
    overall = stats.agg(
        (F.sum("_sum").cast(T.DecimalType(28, 4)) / F.sum("_n").cast(T.DecimalType(20, 0)))
        .cast(avg_type)).first()[0]
    if overall is None:
        return stats.where(F.lit(False)).select(group_col, "average", "rows")
    return (stats.where(F.col("average") > F.lit(overall).cast(avg_type))
            .select(group_col, "average", "rows"))


def above_average_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments whose mean salary is strictly above the mean over all employees.

    ``employees`` has department_id and salary; ``departments`` has
    department_id and name. The head count includes null salaries; employees
    of unknown departments still count in the overall mean.
    """
    groups = above_average_groups(employees, "department_id", "salary", T.DecimalType(23, 8))
    names = departments.select("department_id", "name")
    return groups.join(names, "department_id").select(
        F.col("name").alias("department_name"),
        F.col("average").alias("average_salary"),
        F.col("rows").alias("number_of_employees"))


def above_average_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose mean line total is strictly above the mean over all lines."""
    totals = lines.select("product_id",
                          line_total(F.col("quantity"), F.col("unit_price")).alias("total"))
    groups = above_average_groups(totals, "product_id", "total", T.DecimalType(34, 8))
    names = products.select("product_id", "product_name")
    return groups.join(names, "product_id").select(
        "product_id", "product_name", F.col("average").alias("average_total"),
        F.col("rows").alias("line_count"))


def monthly_category_revenue(headers: DataFrame, lines: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Matched lines and exact revenue per (order year, order month, product category)."""
    prods = products.select("product_id", "category_id")
    h = headers.select("order_id", F.year("order_date").alias("order_year"),
                       F.month("order_date").alias("order_month"))
    joined = (lines.select("order_id", "product_id",
                           line_total(F.col("quantity"), F.col("unit_price")).alias("total"))
              .join(h, "order_id").join(prods, "product_id"))
    return joined.groupBy("order_year", "order_month", "category_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").cast(T.DecimalType(38, 4)).alias("revenue"))


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by total quantity in each category, ties kept.

    Quantities are summed per product with a partial (map-side) aggregate
    first, so a best-selling product is not a hot key. The rank filter lets
    Spark cut each category to its top rows before the window's shuffle.
    """
    prods = products.select("product_id", "category_id")
    totals = (lines.where(F.col("quantity").isNotNull())
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
              .join(prods, "product_id"))
    w = Window.partitionBy("category_id").orderBy(F.col("total_quantity").desc())
    return (totals.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("category_id", "product_id", "total_quantity",
                    F.col("rank").cast("int").alias("rank")))


def order_counts_by_week(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and their lines per (calendar year, calendar week) of the order date.

    Weeks follow the calendar dimension: week 1 holds 1 January and each
    Sunday starts a new week. Lines are counted per order first, so the join
    to headers carries one row per order.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    h = headers.select("order_id", F.year("order_date").alias("calendar_year"),
                       week_of_year("order_date").alias("week_of_year"))
    return (h.join(per_order, "order_id", "left")
            .groupBy("calendar_year", "week_of_year")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("line_count")))


def hot_products(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products taking at least ``min_share`` of all place calls, with their share.

    Per-product counts come from a partial (map-side) aggregate, so each task
    sends one row per product it saw; the counts are exact, which is well
    inside any heavy-hitter error bound and cheaper than a second sketch pass.
    """
    calls = actions.where((F.col("action") == "place") & F.col("product_id").isNotNull())
    counts = materialize(calls.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")),
                         "product-call-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return (counts.select("product_id", (F.col("_n") / F.lit(max(total, 1))).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))


def distinct_customers_per_day(headers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null customers per order day.

    Uses a DataSketches HLL sketch per day (relative error about
    1.04 / sqrt(2^lg_config_k), under 1% by default). Small days stay in the
    sketch's exact list mode, and the sketches merge across tasks, so a busy
    day never gathers its customers in one place.
    """
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return (headers.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")
                 .alias("distinct_customers")))


def line_total_quantiles(lines: DataFrame, products: DataFrame,
                         accuracy: int = 10_000) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile of line totals per category.

    ``percentile_approx`` keeps a bounded summary per group and task, so a
    large category is not gathered in one place; its rank error is at most
    1/accuracy of the group size.
    """
    prods = products.select("product_id", "category_id")
    totals = (lines.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
              .select("product_id", line_total(F.col("quantity"), F.col("unit_price"))
                      .cast("double").alias("total"))
              .join(prods, "product_id"))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (totals.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def customer_order_totals(headers: DataFrame, lines: DataFrame, products: DataFrame,
                          dim_customer: DataFrame) -> DataFrame:
    """Per current customer and calendar month of order date: orders, lines and exact revenue.

    Totals are over the rows of the customer order report (same joins, the
    discount not applied); revenue is null when no line has a total.
    """
    hc = (headers.select("order_id", "customer_id", "order_date")
          .join(current_customers(dim_customer), "customer_id"))
    report = _report(lines, hc, products, extra=[F.col("customer_id")])
    return report.groupBy(
        "customer_id", "company_name", F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").cast(T.DecimalType(38, 4)).alias("revenue"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that two or more orders hold, and how much more often than by chance (``lift``)."""
    held = lines.select("order_id", "product_id").where("order_id IS NOT NULL").distinct()
    orders = held.agg(F.count_distinct("order_id")).first()[0]
    count = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: held.withColumnRenamed("product_id", f"product_{name}")
    pairs = side("a").join(side("b"), "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")).where("orders_together > 1")
    for name in ("a", "b"):
        pairs = pairs.join(count.toDF(f"product_{name}", f"orders_{name}"), f"product_{name}")
    lift = F.col("orders_together") * float(orders) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
