"""Order desk jobs over the call log: placement, guarded insert, updates, lookups,
deletes, cancellations and checks.

A job that changes tables derives every output from one decision table that
it writes first, then writes the outcome, order line and product snapshots
into the same new set folder and commits the set. A failed run leaves no
committed set, so the previous snapshots stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import order_desk, orders
from ledgerkit.operators.admission import stock_after_run
from ledgerkit.operators.scan import plan_chunks
from ledgerkit.sources import snapshots
from ledgerkit.sources.tables import read_table
from ledgerkit.session import materialize, new_run_dir


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def run_placement(spark: SparkSession, base_dir: str, target: str | None = None,
                  guarded: bool = False) -> str:
    """Place (or, with ``guarded``, insert through the stock guard) every place call.

    Returns the committed set folder holding decisions, outcomes, order_lines
    and products.
    """
    actions, products, lines = _tables(spark, base_dir, "order_actions", "products", "order_lines")
    job = "guarded_insert" if guarded else "placement"
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, job))
    decisions = snap.write("decisions", orders.place_decisions(actions, products))
    outcomes = (orders.guarded_outcomes(decisions) if guarded
                else orders.place_outcomes(decisions, products))
    snap.write("outcomes", outcomes)
    added = orders.new_lines(decisions, products, orders.max_line_id(lines),
                             list_price_default=not guarded)
    snap.write("order_lines", lines.unionByName(added))
    snap.write("products", stock_after_run(products, decisions))
    return snap.commit({"job": job})


def placement_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_placement(spark, base_dir), "outcomes")


def placement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_placement(spark, base_dir), "order_lines")


def placement_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_placement(spark, base_dir), "products")


def placement_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    actions, products = _tables(spark, base_dir, "order_actions", "products")
    return orders.stock_ledger(products, orders.place_decisions(actions, products))


def placement_ledger_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.stock_ledger_by_day(*_tables(spark, base_dir, "order_actions", "products"))


def placement_unmet_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.unmet_demand(*_tables(spark, base_dir, "order_actions", "products"))


def _stock_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products after the placement run, for reports that need no new order lines."""
    actions, products = _tables(spark, base_dir, "order_actions", "products")
    return stock_after_run(products, orders.place_decisions(actions, products))


def placement_reorder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.reorder_alerts(_stock_left(spark, base_dir))


def guarded_insert_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_placement(spark, base_dir, guarded=True), "outcomes")


def guarded_insert_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_placement(spark, base_dir, guarded=True),
                                   "order_lines")


def guarded_insert_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_placement(spark, base_dir, guarded=True), "products")


# --- the whole log on shared tables ---------------------------------------------

def run_order_desk(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    """Run every call of the log, whatever its kind, on the same headers, lines and stock.

    Returns the committed set folder holding outcomes, line_versions (every
    state of every line), order_headers, order_lines and products.
    """
    actions, headers, lines, products = _tables(spark, base_dir, "order_actions", "order_headers",
                                                "order_lines", "products")
    desk = order_desk.settle(actions, headers, lines, products)
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "order_desk"))
    snap.write("outcomes", order_desk.outcomes(actions, desk))
    versions = snap.write("line_versions", order_desk.line_versions(desk))
    snap.write("order_headers", order_desk.headers_left(desk, headers))
    snap.write("order_lines", versions.where("to_seq IS NULL").select(*lines.columns))
    snap.write("products", order_desk.stock_left(desk, products))
    return snap.commit({"job": "order_desk"})


def desk_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_order_desk(spark, base_dir), "outcomes")


def desk_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_order_desk(spark, base_dir), "order_lines")


def desk_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_order_desk(spark, base_dir), "products")


def desk_line_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail: each state of each order line with the calls that began and ended it."""
    return snapshots.read_snapshot(spark, run_order_desk(spark, base_dir), "line_versions")


# --- restartable placement -----------------------------------------------------

def place_batch(spark: SparkSession, calls: DataFrame, products: DataFrame, base_line_id: int,
                placed_before: int, folder_root: str, name: str, meta: dict) -> dict:
    """Decide one batch of place calls against ``products`` and commit its snapshot set.

    Line ids continue after the ``placed_before`` lines of earlier batches, so
    a batched run numbers lines exactly as one uninterrupted run.
    """
    snap = snapshots.SnapshotSet(spark, folder_root, name)
    decisions = snap.write("decisions", orders.place_decisions(calls, products))
    snap.write("outcomes", orders.place_outcomes(decisions, products))
    added = snap.write("new_lines", orders.new_lines(decisions, products,
                                                     base_line_id + placed_before))
    snap.write("products", stock_after_run(products, decisions))
    placed = added.count()
    snap.commit({**meta, "placed_total": placed_before + placed})
    return {**meta, "placed_total": placed_before + placed, "folder": snap.folder}


def run_placement_batches(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          batch_rows: int = 5_000_000, stop_after: int | None = None) -> str:
    """Placement in seq-range batches; each committed batch records its highest seq.

    Called again with the same ``run_dir`` after a stop, it resumes after the
    last committed seq, with the stock that batch left, whatever the new
    ``batch_rows``. ``stop_after`` ends the call after that many newly
    committed batches. Once no call is left, the newest set under ``final``
    holds the ``order_lines`` and ``products`` of the whole run; calls that
    arrive later add batches and a new set. Returns ``run_dir``.
    """
    run = run_dir or new_run_dir(spark, "placement_batches")
    actions, products, lines = _tables(spark, base_dir, "order_actions", "products", "order_lines")
    calls = orders.calls_of(actions, "place")
    base, placed_total = orders.max_line_id(lines), 0
    done = [f for f in snapshots.list_dirs(spark, f"{run}/batches")
            if snapshots.path_exists(spark, f"{run}/batches/{f}/{snapshots.MARKER}")]
    number = len(done)
    if done:
        folder = f"{run}/batches/{done[-1]}"
        meta = snapshots.read_marker(spark, folder)
        products = snapshots.read_snapshot(spark, folder, "products")
        placed_total = meta["placed_total"]
        calls = calls.where(F.col("seq") > F.lit(meta["last_seq"]))
    newly = 0
    while not calls.isEmpty():
        if stop_after is not None and newly >= stop_after:
            return run
        last_seq = plan_chunks(calls, "seq", batch_rows).end_of_first()
        meta = place_batch(spark, calls.where(F.col("seq") <= F.lit(last_seq)), products, base,
                           placed_total, f"{run}/batches", f"{number:08d}",
                           {"batch": number, "last_seq": last_seq})
        products = snapshots.read_snapshot(spark, meta["folder"], "products")
        placed_total = meta["placed_total"]
        calls = calls.where(F.col("seq") > F.lit(last_seq))
        number, newly = number + 1, newly + 1
    final = snapshots.SnapshotSet(spark, f"{run}/final", f"{number:08d}")
    if not final.committed():
        added = (spark.read.schema(lines.schema).parquet(f"{run}/batches/*/new_lines")
                 if number else lines.limit(0))
        final.write("order_lines", lines.unionByName(added))
        final.write("products", products)
        final.commit({"placed_total": placed_total})
    return run


def batches_lines(spark: SparkSession, run: str) -> DataFrame:
    """The order lines after the whole run."""
    return snapshots.read_snapshot(spark, snapshots.latest_snapshot_set(spark, f"{run}/final"), "order_lines")


def batches_outcomes(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(f"{run}/batches/*/outcomes")


def _stopped_and_resumed(spark: SparkSession, base_dir: str, batches: int) -> str:
    """A run that stops twice and resumes, each time with another batch size."""
    calls = orders.calls_of(read_table(spark, base_dir, "order_actions"), "place").count()
    size = max(1, -(-calls // batches))
    run = run_placement_batches(spark, base_dir, batch_rows=size, stop_after=1)
    run_placement_batches(spark, base_dir, run_dir=run, batch_rows=max(1, size // 2), stop_after=1)
    return run_placement_batches(spark, base_dir, run_dir=run, batch_rows=2 * size)


def restartable_placement_outcomes(spark: SparkSession, base_dir: str,
                                   batches: int = 4) -> DataFrame:
    """Outcomes of a placement run that was stopped twice and resumed; they equal those of one run."""
    return batches_outcomes(spark, _stopped_and_resumed(spark, base_dir, batches))


def restartable_placement_lines(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """The order lines that such a run leaves: all earlier ones and one for each placed call."""
    return batches_lines(spark, _stopped_and_resumed(spark, base_dir, batches))


# --- updates, lookups, deletes, cancellations -------------------------------------

def run_updates(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    actions, lines, products = _tables(spark, base_dir, "order_actions", "order_lines", "products")
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "updates"))
    snap.write("outcomes", orders.update_outcomes(actions, lines))
    patches = materialize(orders.line_patches(actions, lines), "line-patches")
    snap.write("order_lines", orders.apply_patches(lines, patches))
    snap.write("products", orders.stock_after_patches(lines, patches, products))
    return snap.commit({"job": "updates"})


def update_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_updates(spark, base_dir), "outcomes")


def update_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_updates(spark, base_dir), "order_lines")


def update_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_updates(spark, base_dir), "products")


def lookup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    actions, lines = _tables(spark, base_dir, "order_actions", "order_lines")
    return orders.lookup_lines(actions, lines)


def lookup_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    actions, lines = _tables(spark, base_dir, "order_actions", "order_lines")
    return orders.lookup_misses(actions, lines)


def run_deletes(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    actions, lines = _tables(spark, base_dir, "order_actions", "order_lines")
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "deletes"))
    snap.write("outcomes", orders.delete_outcomes(actions, lines))
    snap.write("order_lines", orders.delete_lines(actions, lines))
    return snap.commit({"job": "deletes"})


def delete_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_deletes(spark, base_dir), "outcomes")


def delete_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_deletes(spark, base_dir), "order_lines")


def run_cancellations(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    actions, headers, lines = _tables(spark, base_dir, "order_actions", "order_headers",
                                      "order_lines")
    new_headers, new_lines = orders.cascade_cancel(actions, headers, lines)
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "cancellations"))
    # Lines first: a committed set never holds lines of a deleted header.
    snap.write("order_lines", new_lines)
    snap.write("order_headers", new_headers)
    return snap.commit({"job": "cancellations"})


def cancelled_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_cancellations(spark, base_dir), "order_headers")


def cancelled_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_cancellations(spark, base_dir), "order_lines")


def run_validation(spark: SparkSession, base_dir: str, target: str | None = None) -> str:
    """Split the call log into a clean table and a quarantine table with reasons."""
    (actions,) = _tables(spark, base_dir, "order_actions")
    valid, quarantine = orders.validate_actions(actions)
    snap = snapshots.SnapshotSet(spark, target or new_run_dir(spark, "action_validation"))
    snap.write("clean", valid)
    snap.write("quarantine", quarantine)
    return snap.commit({"job": "action_validation"})


def quarantined_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.read_snapshot(spark, run_validation(spark, base_dir), "quarantine")


def line_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.line_key_duplicates(read_table(spark, base_dir, "order_lines"))


def orphan_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.orphan_lines(*_tables(spark, base_dir, "order_lines", "order_headers", "products"))


def header_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.header_orphans(*_tables(spark, base_dir, "order_headers", "dim_customer"))


def late_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.late_actions(read_table(spark, base_dir, "order_actions"))


def placement_restock_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.restock_plan(_stock_left(spark, base_dir), read_table(spark, base_dir, "suppliers"))
