"""Order desk operations over a log of calls: place, guarded insert, update,
lookup, delete and cancel.

Each operation takes the calls as a frame (in ``seq`` order where order
matters) and returns new snapshots of the tables it changes plus one outcome
row per call. Order lines are addressed by their (order_id, product_id) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import wall_clock_micros
from ledgerkit.operators import admission
from ledgerkit.operators.scan import plan_chunks, prefix_scan

ACTIONS = ("place", "update", "delete_line", "cancel_order", "lookup")
LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "unit_price", "discount"]
PAIR = ["order_id", "product_id"]

# Outcome messages of the order desk, as its callers see them.
MSG_INVALID_PRODUCT = "Invalid ProductID."
MSG_NOT_ENOUGH_STOCK = "Not enough stock available. Operation aborted."
MSG_PLACED = "Order placed successfully."
MSG_NOT_FOUND_UPDATE = "Order detail not found."
MSG_UPDATED = "Order details updated successfully."
MSG_NOT_FOUND_DELETE = "Invalid OrderID or ProductID. No matching record found."
MSG_DELETED = "Order detail deleted successfully."
MSG_GUARD_PLACED = "Order placed and stock updated successfully."
MSG_GUARD_REJECTED = "Order could not be placed due to insufficient stock."


def calls_of(actions: DataFrame, action: str) -> DataFrame:
    """Calls whose action is exactly ``action`` (case and white space matter)."""
    return actions.where(F.col("action") == F.lit(action))


# --- placing lines -----------------------------------------------------------

def place_decisions(actions: DataFrame, products: DataFrame, **kwargs) -> DataFrame:
    """Admission decisions for the place calls, in seq order, against product stock."""
    calls = calls_of(actions, "place").select(
        "seq", "order_id", "product_id", "quantity", "unit_price", "discount")
    return admission.admit(calls, products, **kwargs)


def place_outcomes(decisions: DataFrame, products: DataFrame) -> DataFrame:
    """One outcome row per place call: status, message, stock after, reorder warning."""
    reorder = products.select("product_id", "reorder_level")
    d = decisions.join(reorder, "product_id", "left")
    status = (F.when(~F.col("_known"), F.lit("invalid_product"))
              .when(F.col("quantity").isNull(), F.lit("invalid_quantity"))
              .when(F.col("accepted"), F.lit("placed"))
              .otherwise(F.lit("insufficient_stock")))
    message = (F.when(F.col("status") == "invalid_product", F.lit(MSG_INVALID_PRODUCT))
               .when(F.col("status") == "insufficient_stock", F.lit(MSG_NOT_ENOUGH_STOCK))
               .when(F.col("status") == "placed", F.lit(MSG_PLACED)))
    below = F.coalesce((F.col("status") == "placed")
                       & (F.col("stock_after") < F.col("reorder_level")), F.lit(False))
    return (d.withColumn("status", status)
            .select("seq", "order_id", "product_id", "status", message.alias("message"),
                    F.lit(0).alias("return_code"),
                    F.when(F.col("_known"), F.col("stock_after")).cast("int").alias("stock_after"),
                    below.alias("below_reorder")))


def guarded_outcomes(decisions: DataFrame) -> DataFrame:
    """One outcome row per call through the stock guard: placed or insufficient_stock."""
    placed = F.col("accepted")
    return decisions.select(
        "seq", "order_id", "product_id",
        F.when(placed, F.lit("placed")).otherwise(F.lit("insufficient_stock")).alias("status"),
        F.when(placed, F.lit(MSG_GUARD_PLACED)).otherwise(F.lit(MSG_GUARD_REJECTED)).alias("message"),
        F.lit(None).cast("int").alias("return_code"),
        F.col("stock_after").cast("int").alias("stock_after"))


def new_lines(decisions: DataFrame, products: DataFrame, base_line_id: int,
              list_price_default: bool = True, rows_per_chunk: int | None = None) -> DataFrame:
    """Order lines for the accepted calls, numbered after ``base_line_id`` in seq order.

    With ``list_price_default`` a null price becomes the product's list price.
    """
    accepted = decisions.where(F.col("accepted"))
    if list_price_default:
        prices = products.select("product_id", F.col("unit_price").alias("_list_price"))
        accepted = (accepted.join(prices, "product_id", "left")
                    .withColumn("unit_price", F.coalesce(F.col("unit_price"), F.col("_list_price"))))
    rows = accepted.select("seq", "order_id", "product_id", "quantity", "unit_price", "discount")
    numbered = admission.number_new_rows(rows, "seq", base_line_id, rows_per_chunk=rows_per_chunk)
    return numbered.select(*LINE_COLUMNS)


def max_line_id(lines: DataFrame) -> int:
    value = lines.agg(F.max("line_id")).first()[0]
    return int(value) if value is not None else 0


def stock_ledger(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """Opening stock, placed calls and quantity, and closing stock per product."""
    placed = (decisions.where(F.col("accepted"))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("_calls"),
                                         F.sum("quantity").alias("_qty")))
    j = products.select("product_id", "units_in_stock").join(placed, "product_id", "left")
    return j.select(
        "product_id", F.col("units_in_stock").alias("opening_stock"),
        F.coalesce(F.col("_calls"), F.lit(0)).cast("bigint").alias("placed_calls"),
        F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("placed_quantity"),
        (F.col("units_in_stock") - F.coalesce(F.col("_qty"), F.lit(0))).cast("int")
        .alias("closing_stock"))


def stock_ledger_by_day(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and day of client time with placed calls: opening stock, placed quantity, closing stock.

    Calls are decided in ``seq`` order; the days only group them, so stock may be negative.
    """
    calls = calls_of(actions, "place").select("seq", "product_id", "quantity", F.to_date("requested_at").alias("stock_day"))
    days = admission.admit(calls, products).where("accepted").groupBy("product_id", "stock_day").agg(
        F.sum("quantity").alias("placed_quantity"))
    so_far = F.sum("placed_quantity").over(Window.partitionBy("product_id").orderBy("stock_day"))
    return days.join(products.select("product_id", "units_in_stock"), "product_id").select(
        "product_id", "stock_day", (F.col("units_in_stock") - so_far + F.col("placed_quantity")).alias("opening_stock"),
        "placed_quantity", (F.col("units_in_stock") - so_far).alias("closing_stock"))


def unmet_demand(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products with refused place calls, what was refused, and the opening stock that would have met all calls.

    A call passes with all earlier ones when the opening stock covers their
    summed quantity, so the greatest running sum is what was needed.
    """
    decided = admission.admit(calls_of(actions, "place").select("seq", "product_id", "quantity"), products) \
        .where("_known AND quantity IS NOT NULL").select("seq", "product_id", "quantity", "accepted")
    refused = decided.where("NOT accepted").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("refused_calls"), F.sum("quantity").alias("refused_quantity"))
    calls = decided.join(refused.select("product_id"), "product_id", "left_semi") \
        .select("seq", "product_id", F.col("quantity").cast("long").alias("quantity"))
    needed = prefix_scan(calls, ["product_id"], "seq", "quantity").groupBy("product_id").agg(
        F.max("_cum").alias("stock_needed"))
    return products.select("product_id", "units_in_stock").join(refused, "product_id").join(needed, "product_id")


def reorder_alerts(products_after: DataFrame) -> DataFrame:
    """Products whose stock is strictly below their reorder level."""
    return (products_after.where(F.col("units_in_stock") < F.col("reorder_level"))
            .select("product_id", "product_name", "units_in_stock", "reorder_level"))


# --- updating lines ----------------------------------------------------------

def _called_pairs(actions: DataFrame, action: str, lines: DataFrame) -> DataFrame:
    """Per pair that an ``action`` call names: the lines holding it, and the quantity when one does."""
    called = calls_of(actions, action).select(*PAIR)
    return lines.join(called, PAIR, "left_semi").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_holders"), F.first("quantity").alias("_q0"))


def update_outcomes(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """One outcome row per update call.

    Whether a call applies depends only on its pair: held by two or more rows
    (duplicate_line), by none or with a null quantity (not_found, and patches
    never make a quantity null), or updatable. So statuses need no ordering.
    """
    calls = calls_of(actions, "update").select("seq", *PAIR)
    j = calls.join(_called_pairs(actions, "update", lines), PAIR, "left")
    status = (F.when(F.col("_holders") >= 2, F.lit("duplicate_line"))
              .when(F.col("_holders").isNull() | F.col("_q0").isNull(), F.lit("not_found"))
              .otherwise(F.lit("updated")))
    j = j.withColumn("status", status)
    message = (F.when(F.col("status") == "not_found", F.lit(MSG_NOT_FOUND_UPDATE))
               .when(F.col("status") == "updated", F.lit(MSG_UPDATED)))
    return j.select("seq", *PAIR, "status", message.alias("message"),
                    F.lit(0).alias("return_code"))


def _latest_non_null(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq")))


def line_patches(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per pair that updates change, the latest non-null value of each field."""
    stats = _called_pairs(actions, "update", lines).where(
        (F.col("_holders") == 1) & F.col("_q0").isNotNull())
    return (calls_of(actions, "update").join(stats.select(*PAIR), PAIR, "left_semi")
            .groupBy(*PAIR).agg(*[_latest_non_null(c).alias("_p_" + c)
                                  for c in ("quantity", "unit_price", "discount")]))


def apply_patches(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Order lines with their patches."""
    j = lines.join(patches, PAIR, "left")
    return j.select(*[F.coalesce(F.col("_p_" + c), F.col(c)).alias(c)
                      if c in ("quantity", "unit_price", "discount") else F.col(c)
                      for c in LINE_COLUMNS])


def stock_after_patches(lines: DataFrame, patches: DataFrame, products: DataFrame) -> DataFrame:
    """Products with stock raised by (quantity before - quantity after) of every patched line."""
    changed = patches.where(F.col("_p_quantity").isNotNull()).select(*PAIR, "_p_quantity")
    delta = (lines.select(*PAIR, "quantity").join(changed, PAIR)
             .groupBy("product_id").agg(F.sum(F.col("quantity") - F.col("_p_quantity")).alias("_delta")))
    j = products.join(delta, "product_id", "left")
    stock = (F.col("units_in_stock") + F.coalesce(F.col("_delta"), F.lit(0))).cast("int")
    return j.select(*[stock.alias(c) if c == "units_in_stock" else F.col(c)
                      for c in products.columns])


def update_lines(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines after all update calls: each field takes its latest non-null patch."""
    return apply_patches(lines, line_patches(actions, lines))


def update_stock(actions: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products after all update calls: stock rises by original minus final quantity per line."""
    return stock_after_patches(lines, line_patches(actions, lines), products)


# --- lookups -----------------------------------------------------------------

def lookup_lines(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """All lines of each looked-up order, under the seq of every lookup call."""
    calls = calls_of(actions, "lookup").select("seq", "order_id").where(F.col("order_id").isNotNull())
    return calls.join(lines, "order_id").select("seq", *LINE_COLUMNS)


def lookup_misses(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Lookup calls whose order has no lines (or whose order id is null)."""
    calls = calls_of(actions, "lookup").select("seq", "order_id")
    missing = calls.join(lines.select("order_id").distinct(), "order_id", "left_anti")
    return missing.select(
        "seq", "order_id", F.lit("not_found").alias("status"),
        F.concat(F.lit("The OrderID "), F.col("order_id").cast("string"),
                 F.lit(" does not exist")).alias("message"),
        F.lit(1).alias("return_code"))


# --- deleting lines and cancelling orders -------------------------------------

def delete_outcomes(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """One outcome per delete call: the first call for a present pair deletes all its rows."""
    calls = calls_of(actions, "delete_line").select("seq", *PAIR)
    first = (calls.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy(*PAIR).agg(F.min("seq").alias("_first")))
    held = _called_pairs(actions, "delete_line", lines).select(*PAIR, F.col("_holders").alias("_held"))
    j = (calls.join(first, PAIR, "left").join(held, PAIR, "left"))
    deleted = (F.col("seq") == F.col("_first")) & F.col("_held").isNotNull()
    deleted = F.coalesce(deleted, F.lit(False))
    return j.select(
        "seq", *PAIR,
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
        F.when(deleted, F.lit(MSG_DELETED)).otherwise(F.lit(MSG_NOT_FOUND_DELETE)).alias("message"),
        F.when(deleted, F.lit(0)).otherwise(F.lit(-1)).alias("return_code"),
        F.when(deleted, F.col("_held")).otherwise(F.lit(0)).cast("bigint").alias("lines_deleted"))


def delete_lines(actions: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines whose pair no delete call names."""
    keys = (calls_of(actions, "delete_line").select(*PAIR)
            .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct())
    return lines.join(keys, PAIR, "left_anti").select(*lines.columns)


def cancelled_orders(actions: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct ids of cancelled orders that have a header."""
    ids = (calls_of(actions, "cancel_order").select("order_id")
           .where(F.col("order_id").isNotNull()).distinct())
    return ids.join(headers.select("order_id"), "order_id", "left_semi")


def cascade_cancel(actions: DataFrame, headers: DataFrame,
                   lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and lines after cancelling orders: lines go with their header, never after it."""
    gone = cancelled_orders(actions, headers)
    return (headers.join(gone, "order_id", "left_anti").select(*headers.columns),
            lines.join(gone, "order_id", "left_anti").select(*lines.columns))


# --- checks on the log and the tables ---------------------------------------

def validate_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the call log into valid calls and quarantined calls with a reason."""
    a = F.col("action")
    known = a.isin(*ACTIONS)
    missing = (F.col("order_id").isNull()
               | (a.isin("place", "update", "delete_line") & F.col("product_id").isNull())
               | ((a == "place") & F.col("quantity").isNull()))
    reason = (F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_action"))
              .when(missing, F.lit("missing_field")))
    tagged = actions.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("seq", "action", "reason")
    return valid, quarantine


def line_key_duplicates(lines: DataFrame) -> DataFrame:
    """(order, product) pairs held by more than one line."""
    return (lines.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("line_count"))
            .where(F.col("line_count") > 1))


def orphan_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order has no header or whose product is unknown."""
    h = headers.select("order_id").distinct().withColumn("_h", F.lit(True))
    p = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    j = lines.select("line_id", *PAIR).join(h, "order_id", "left").join(p, "product_id", "left")
    return (j.select("line_id", *PAIR, F.col("_h").isNull().alias("missing_header"),
                     F.col("_p").isNull().alias("missing_product"))
            .where(F.col("missing_header") | F.col("missing_product")))


def header_orphans(headers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Headers whose customer is null or unknown, or known without a current row."""
    keys = dim_customer.groupBy("customer_id").agg(
        F.max(F.coalesce(F.col("is_current"), F.lit(False)).cast("int")).alias("_cur"))
    j = headers.select("order_id", "customer_id").join(keys, "customer_id", "left")
    return (j.where(F.col("_cur").isNull() | (F.col("_cur") == 0))
            .select("order_id", "customer_id", F.col("_cur").isNull().alias("unknown_customer")))


def late_actions(actions: DataFrame, allowance_seconds: int = 3600,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Calls whose client time lags more than the allowance behind any earlier call's time.

    The running maximum of ``requested_at`` over ``seq`` is one global ordered
    scan; it runs in seq-range chunks (maximum is associative), so no single
    task sees the whole log.
    """
    kwargs = {"rows_per_chunk": rows_per_chunk} if rows_per_chunk else {}
    rows = actions.select("seq", "requested_at")
    plan = plan_chunks(rows, "seq", **kwargs)
    rows = rows.withColumn("_chunk", plan.chunk_of(F.col("seq")))
    before = (Window.partitionBy("_chunk").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_local", F.max("requested_at").over(before))
    chunk_max = rows.groupBy("_chunk").agg(F.max("requested_at").alias("_cmax"))
    prior = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk: a small table scanned in one task and broadcast back.
    chunk_max = chunk_max.withColumn("_prev", F.max("_cmax").over(prior)).select("_chunk", "_prev")
    j = rows.join(F.broadcast(chunk_max), "_chunk")
    high = F.greatest(F.col("_local"), F.col("_prev"))
    seconds = wall_clock_micros("high_before") - wall_clock_micros("requested_at")
    return (j.withColumn("high_before", high)
            .where(seconds > F.lit(allowance_seconds * 1_000_000))
            .select("seq", "requested_at", "high_before",
                    F.floor(seconds / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")))


def restock_plan(products_after: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products below their reorder level, the quantity that brings them back to it,
    and the supplier to order from (null when the supplier is unknown)."""
    low = products_after.where(F.col("units_in_stock") < F.col("reorder_level"))
    names = suppliers.select("supplier_id", "company_name")
    return (low.join(names, "supplier_id", "left")
            .select("product_id", "product_name", "supplier_id", "company_name",
                    "units_in_stock", "reorder_level",
                    (F.col("reorder_level") - F.col("units_in_stock")).alias("reorder_quantity")))
