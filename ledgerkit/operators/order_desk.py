"""The whole request log of the order desk on one shared state, in ``seq`` order.

Placed lines can be updated, deleted and cancelled by later calls, and an
update moves the stock that decides later placements. All of this stays within
a product, apart from cancelled orders, which are known beforehand. So the
calls of a product are run one after another in a single pass, with the
products spread over the tasks (``_run_products``).

A product with more calls than one task should take is settled in passes, each
of them parallel within the product. Two facts allow this:

- Given which place calls pass, the life of every line follows from the calls
  about its (order, product) pair alone (``line_states``).
- Given how updates move stock, which place calls pass is an admission run
  over all products at once (``admission.admit``).

``_settle_busy`` alternates between the two until nothing changes. The result is
that of one call after another: a decision depends on earlier calls only, so
in every pass at least the first wrong one of each product is put right, and
a state without a change has none. Only products whose stock moves changed
are decided again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators import admission
from ledgerkit.operators.orders import LINE_COLUMNS, PAIR, calls_of, max_line_id
from ledgerkit.operators.scan import DEFAULT_ROWS_PER_CHUNK, prefix_scan
from ledgerkit.session import stored

VALUES = ["quantity", "unit_price", "discount"]


@dataclass
class Desk:
    """What the log did."""

    decisions: DataFrame    # every place call and its admission columns
    moves: DataFrame        # stock that updates took (``quantity``), by ``seq`` and ``product_id``
    cancels: DataFrame      # the call that cancelled each order
    states: DataFrame       # lines that calls touched, from state to state (``line_states``)
    created: DataFrame      # all lines: stored ones (``seq`` null) and placed ones


def _named(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def cancelling_calls(actions: DataFrame, headers: DataFrame) -> DataFrame:
    """``order_id`` and ``seq`` of the first cancel call for each order with a header."""
    return calls_of(actions, "cancel_order").groupBy("order_id").agg(F.min("seq").alias("seq")) \
        .join(headers.select("order_id"), "order_id", "left_semi")


def line_states(actions: DataFrame, created: DataFrame, cancels: DataFrame, pairs: DataFrame) -> DataFrame:
    """All events of ``pairs`` with what they met: one row per line, update, delete and cancel.

    ``kind`` is line, update, delete_line or cancel_order. A pair's lines live
    until the next removal; ``live`` counts those held after a line was added,
    or before any other call. A call updates (``updated``) when one line with a
    quantity is held; ``old`` is its quantity before. On lines and updates,
    ``quantity``, ``unit_price`` and ``discount`` are the values from then on;
    ``to_seq`` and ``ended_by`` tell what ended them.
    """
    none = lambda *names: [F.lit(None).cast("long").alias(n) for n in names]
    calls = _named(actions.where(F.col("action").isin("update", "delete_line")))
    parts = [
        created.select("seq", F.lit("line").alias("kind"), *LINE_COLUMNS),
        calls.select("seq", F.col("action").alias("kind"), *none("line_id"), *PAIR, *VALUES),
        cancels.join(pairs, "order_id").select(
            "seq", F.lit("cancel_order").alias("kind"), *none("line_id"), *PAIR,
            *[F.lit(None).cast(created.schema[v].dataType).alias(v) for v in VALUES])]
    events = parts[0].unionByName(parts[1]).join(pairs, PAIR, "left_semi").unionByName(parts[2])

    def window(*more: str, frame: tuple[int, int] | None = None) -> Window:
        ordered = Window.partitionBy(*PAIR, *more).orderBy(F.asc_nulls_first("seq"), "line_id")
        return ordered.rowsBetween(*frame) if frame else ordered

    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    before, so_far, all_rows = (start, -1), (start, 0), (start, end)
    line, update = F.col("kind") == "line", F.col("kind") == "update"
    removal = F.when(~line & ~update, F.struct("seq", "kind"))
    spans = events.withColumn("_span", F.coalesce(F.count(removal).over(window(frame=before)), F.lit(0))) \
        .withColumn("live", F.count(F.when(line, 1)).over(window("_span", frame=so_far))) \
        .withColumn("_removal", F.max(removal).over(window("_span", frame=all_rows)))
    own = lambda frame: window("_span", "live", frame=frame)
    known = F.first("quantity").over(own(all_rows)).isNotNull()
    held = spans.withColumn("updated", update & (F.col("live") == 1) & known) \
        .withColumn("old", F.last("quantity", ignorenulls=True).over(own(before)))
    latest = lambda v: F.when(F.col("live") == 1, F.last(v, ignorenulls=True).over(own(so_far))).otherwise(F.col(v))
    # The first line of a span keeps its state until the next update, later lines until the removal.
    following = F.min(F.when(F.col("updated"), F.struct("seq", "kind"))).over(own((1, end)))
    ended = F.when(F.col("live") == 1, F.coalesce(following, F.col("_removal"))).otherwise(F.col("_removal"))
    return held.select("seq", "kind", F.when(F.col("live") == 1, F.first("line_id").over(own(all_rows)))
                       .otherwise(F.col("line_id")).alias("line_id"), *PAIR, "live", "updated", "old",
                       *[latest(v).alias(v) for v in VALUES],
                       ended["seq"].alias("to_seq"), ended["kind"].alias("ended_by"))


def _pairs_of(calls: DataFrame) -> DataFrame:
    return _named(calls).select(*PAIR).distinct()


def _stock_moves(actions: DataFrame, lines: DataFrame, decisions: DataFrame, cancels: DataFrame,
                 pairs: DataFrame) -> DataFrame:
    """What each applied update takes from stock, if ``decisions`` tell which place calls pass."""
    placed = decisions.where("accepted").select("seq", F.col("seq").alias("line_id"), *PAIR, *VALUES)
    created = lines.select(F.lit(None).cast("long").alias("seq"), *LINE_COLUMNS).unionByName(placed)
    return line_states(actions, created, cancels, pairs).where("updated AND quantity != old") \
        .select("seq", "product_id", (F.col("quantity") - F.col("old")).alias("quantity"))


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the calls of one product after another; ``_first`` marks where a product begins.

    ``taken`` is what a call took from the stock.
    """
    stock, lines = None, {}                              # by order: how many lines it has, and the first one's quantity
    for batch in batches:
        accepted, after, moved = [], [], []
        columns = ["_first", "_stock0", "kind", "order_id", "quantity"]
        for first, start, kind, order, quantity in zip(*admission.values_of(batch, columns)):
            if first:
                stock, lines = start, {}
            count, held = lines.get(order, (0, None))
            passes, taken = False, 0
            if kind == "place":
                passes = stock is not None and quantity is not None and stock >= quantity
                taken = quantity if passes else 0
            elif kind == "update":
                if count == 1 and held is not None and quantity is not None:
                    taken = quantity - held
                    lines[order] = 1, quantity
            elif kind != "line":
                lines.pop(order, None)
            if passes or kind == "line":
                lines[order] = count + 1, held if count else quantity
            if stock is not None:
                stock -= taken
            accepted.append(passes)
            after.append(stock)
            moved.append(taken)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(accepted, pa.bool_()), pa.array(after, pa.int64()), pa.array(moved, pa.int64())],
            [*batch.schema.names, "accepted", "stock_after", "taken"])


def _run_products(calls: DataFrame, lines: DataFrame, cancels: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions on place calls and the stock moves of updates, each product's calls in one task."""
    events = calls.unionByName(lines.withColumn("kind", F.lit("line")), allowMissingColumns=True) \
        .unionByName(cancels.withColumn("kind", F.lit("cancel_order")), allowMissingColumns=True)
    rows = admission.in_product_order(events, products, F.asc_nulls_first("seq"), "line_id")
    schema = T.StructType(rows.schema.fields + [
        T.StructField("accepted", T.BooleanType()), T.StructField("stock_after", T.LongType()),
        T.StructField("taken", T.LongType())])
    run = stored(rows.mapInArrow(_one_by_one, schema).where("kind = 'place' OR kind = 'update' AND taken != 0"), "desk-run")
    decisions = run.where("kind = 'place'").withColumn("_known", F.col("_stock0").isNotNull()) \
        .withColumn("stock_after", F.col("stock_after").cast("int"))
    return (decisions.select("seq", *PAIR, *VALUES, *admission.DECISION_COLUMNS),
            run.where("kind = 'update'").select("seq", "product_id", F.col("taken").cast("int").alias("quantity")))


def _settle_busy(actions: DataFrame, lines: DataFrame, cancels: DataFrame, updated: DataFrame, products: DataFrame,
                 rows_per_chunk: int) -> tuple[DataFrame, DataFrame]:
    """Decisions on place calls and the stock moves of updates, in passes over all calls (see the module text)."""
    calls = calls_of(actions, "place").select("seq", *PAIR, *VALUES)
    decisions = stored(admission.admit(calls, products, rows_per_chunk), "desk-decisions")
    moves = actions.sparkSession.createDataFrame([], "seq long, product_id long, quantity int")
    while True:
        found = stored(_stock_moves(actions, lines, decisions, cancels, updated), "stock-moves")
        other = moves.exceptAll(found).union(found.exceptAll(moves)).select("product_id").distinct()
        changed = stored(other, "products-to-decide")
        moves = found
        if changed.isEmpty():
            return decisions, moves
        again = calls.withColumn("forced", F.lit(False)).unionByName(
            moves.withColumn("forced", F.lit(True)), allowMissingColumns=True).join(changed, "product_id", "left_semi")
        redone = admission.admit(again, products, rows_per_chunk, forced="forced").where("NOT forced").drop("forced")
        decisions = stored(decisions.join(changed, "product_id", "left_anti").unionByName(redone), "desk-decisions")


def settle(actions: DataFrame, headers: DataFrame, lines: DataFrame, products: DataFrame,
           rows_per_chunk: int | None = None) -> Desk:
    """Run the log. Actions match exactly, null keys match nothing, and removals restock nothing."""
    cancels = stored(cancelling_calls(actions, headers), "order-cancels")
    updated = stored(_pairs_of(calls_of(actions, "update")), "updated-pairs")
    held = stored(lines.join(updated, PAIR, "left_semi"), "updated-lines")
    cancelled = cancels.join(updated, "order_id")
    places, changes = F.col("action") == "place", F.col("action").isin("update", "delete_line")
    calls = actions.where(places | (changes & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())) \
        .select("seq", F.col("action").alias("kind"), *PAIR, *VALUES)
    chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    busy = admission.busy_products(calls.select("product_id").union(held.select("product_id"))
                                   .union(cancelled.select("product_id")), chunk)
    few = lambda frame: frame.where(~admission.is_busy(busy)) if busy else frame
    decisions, moves = _run_products(few(calls), few(held), few(cancelled), products)
    if busy:
        many = admission.is_busy(busy)
        more = _settle_busy(actions.where(many), held.where(many), cancels, updated.where(many), products, chunk)
        decisions, moves = decisions.unionByName(more[0]), moves.unionByName(more[1])
    prices = products.select("product_id", F.col("unit_price").alias("_list_price"))
    placed = decisions.where("accepted").join(prices, "product_id", "left").withColumn(
        "unit_price", F.coalesce("unit_price", "_list_price")).select("seq", *PAIR, *VALUES)
    numbered = admission.number_new_rows(placed, "seq", max_line_id(lines), rows_per_chunk=rows_per_chunk)
    created = stored(lines.select(F.lit(None).cast("long").alias("seq"), *LINE_COLUMNS)
                          .unionByName(numbered.select("seq", *LINE_COLUMNS)), "all-lines")
    called = _pairs_of(actions.where(F.col("action").isin("update", "delete_line")))
    touched = called.union(created.join(cancels.select("order_id"), "order_id", "left_semi").select(*PAIR)).distinct()
    states = stored(line_states(actions, created, cancels, touched), "line-states")
    return Desk(decisions, moves, cancels, states, created)


def line_versions(desk: Desk) -> DataFrame:
    """Every state of every line: its values, the call that began it and the one that ended it."""
    quiet = desk.created.join(desk.states.select(*PAIR).distinct(), PAIR, "left_anti").select(
        *LINE_COLUMNS, F.col("seq").alias("from_seq"), F.lit(None).cast("long").alias("to_seq"),
        F.lit(None).cast("string").alias("ended_by"))
    moved = desk.states.where("kind = 'line' OR updated").select(
        *LINE_COLUMNS, F.col("seq").alias("from_seq"), "to_seq", "ended_by")
    return quiet.unionByName(moved)


def lines_left(desk: Desk) -> DataFrame:
    return line_versions(desk).where("to_seq IS NULL").select(*LINE_COLUMNS)


def headers_left(desk: Desk, headers: DataFrame) -> DataFrame:
    return headers.join(desk.cancels.select("order_id"), "order_id", "left_anti").select(*headers.columns)


def stock_left(desk: Desk, products: DataFrame) -> DataFrame:
    """Products with the stock that placed lines and updates leave."""
    taken = desk.decisions.select("product_id", "quantity", "accepted").unionByName(
        desk.moves.select("product_id", "quantity", F.lit(True).alias("accepted")))
    return admission.stock_after_run(products, taken)


def _lookups(actions: DataFrame, desk: Desk, rows_per_chunk: int | None) -> DataFrame:
    """Every lookup call and whether its order has lines then: a running count of lines added and removed."""
    calls = calls_of(actions, "lookup").select("seq", "order_id")
    orders = calls.select("order_id").distinct()
    first = F.lit(actions.agg(F.min("seq")).first()[0] or 0) - 1          # stored lines come before all calls
    added = desk.created.select("order_id", F.coalesce("seq", first).alias("seq"), F.lit(1).alias("n"))
    removed = desk.states.where("kind IN ('delete_line', 'cancel_order')").select(
        "order_id", "seq", -F.col("live").alias("n"))
    events = stored(added.union(removed).join(orders, "order_id", "left_semi")
                    .union(calls.where("order_id IS NOT NULL").select("order_id", "seq", F.lit(0)))
                    .groupBy("order_id", "seq").agg(F.sum("n").alias("n")), "line-counts")
    kwargs = {"rows_per_chunk": rows_per_chunk} if rows_per_chunk else {}
    counted = prefix_scan(events, ["order_id"], "seq", "n", **kwargs).select("order_id", "seq", "_cum")
    return calls.join(counted, ["order_id", "seq"], "left").select("seq", _found(F.col("_cum") > 0, "found"))


def _found(condition: Column, status: str) -> Column:
    return F.when(condition, F.lit(status)).otherwise(F.lit("not_found")).alias("status")


def outcomes(actions: DataFrame, desk: Desk, rows_per_chunk: int | None = None) -> DataFrame:
    """``seq``, ``action`` and ``status`` of every call of a known action."""
    placed = desk.decisions.select("seq", F.when(~F.col("_known"), "invalid_product")
                                   .when(F.col("quantity").isNull(), "invalid_quantity")
                                   .when(F.col("accepted"), "placed").otherwise("insufficient_stock").alias("status"))
    met = desk.states.select("seq", "kind", "live", "updated")
    join = lambda action, other: calls_of(actions, action).select("seq").join(other, "seq", "left")
    updates = join("update", met.where("kind = 'update'")).select(
        "seq", F.when(F.col("live") > 1, "duplicate_line").when(F.col("updated"), "updated").otherwise("not_found")
        .alias("status"))
    deletes = join("delete_line", met.where("kind = 'delete_line'")).select("seq", _found(F.col("live") > 0, "deleted"))
    cancels = join("cancel_order", desk.cancels).select("seq", _found(F.col("order_id").isNotNull(), "cancelled"))
    parts = {"place": placed, "update": updates, "delete_line": deletes, "cancel_order": cancels,
             "lookup": _lookups(actions, desk, rows_per_chunk)}
    out = None
    for action, part in parts.items():
        rows = part.select("seq", F.lit(action).alias("action"), "status")
        out = rows if out is None else out.unionByName(rows)
    return out
