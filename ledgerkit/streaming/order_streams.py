"""Order desk streams: validation of the call log, placement as calls arrive, and
the customer order report kept current as lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import orders, reports
from ledgerkit.operators.admission import stock_after_run
from ledgerkit.session import materialize
from ledgerkit.streaming.ledger import BatchLedger, BucketedState, PartitionedLog, run_available


def validate_stream(spark: SparkSession, actions_stream: DataFrame, root: str) -> BatchLedger:
    """Judge every call once, whatever batch it arrives in: clean and quarantine tables."""
    ledger = BatchLedger(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        valid, quarantine = orders.validate_actions(batch)
        ledger.write("clean", batch_id, valid)
        ledger.write("quarantine", batch_id, quarantine)
        ledger.commit(batch_id)

    run_available(actions_stream, handle, f"{root}/_checkpoint")
    return ledger


DECIDED = ["seq", "order_id", "product_id", "quantity", "unit_price", "discount", "_stock0", "_known",
           "accepted", "stock_after"]


def _stock_state(ledger: BatchLedger, products: DataFrame, buckets: int) -> BucketedState:
    """Per product the current stock and the last call that was decided against it."""
    initial = products.select("product_id", "units_in_stock", F.lit(None).cast("long").alias("last_seq"))
    return BucketedState(ledger, initial, "product_id", buckets)


def _latest(rows: DataFrame) -> DataFrame:
    """The newest version of each call's row."""
    newest = F.max_by(F.struct(*rows.columns), "version").alias("_row")
    return rows.groupBy("seq").agg(newest).select("_row.*")


def placement_stream(spark: SparkSession, actions_stream: DataFrame, products: DataFrame, root: str,
                     buckets: int = 64, compact_every: int = 50) -> BatchLedger:
    """Decide place calls as they arrive, in any order, carrying per-product stock across micro-batches.

    Calls above all decided ones of their product run against its current
    stock. A late call takes the stock back to where it was before it, and the
    product's later calls are decided again. Outcomes are published at once;
    those that a late call changes are published again under a higher
    ``version``. Stock and decisions are kept in hash buckets of products, so a
    micro-batch reads and writes only the buckets that it touches.
    """
    ledger = BatchLedger(spark, root)
    state = _stock_state(ledger, products, buckets)
    log = PartitionedLog(ledger, "_bucket", state.bucket_of, compact_every)
    columns = [*DECIDED, "version"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        last = ledger.last()
        calls = materialize(orders.calls_of(batch, "place").select(*DECIDED[:6]), "arrived-calls")
        touched = calls.select("product_id").where("product_id IS NOT NULL").distinct()
        # At most ``buckets`` values: a small, bounded list.
        wanted = sorted(r[0] for r in touched.select(state.bucket_of(touched)).distinct().collect())
        stock = state.rows(state.manifest(), wanted).join(touched, "product_id", "left_semi")
        late = materialize(calls.join(stock, "product_id").where("seq < last_seq").groupBy("product_id")
                           .agg(F.min("seq").alias("_from")), "late-products")
        before = None
        if not late.isEmpty():
            wanted = sorted(r[0] for r in late.select(state.bucket_of(late)).distinct().collect())
            before = materialize(_latest(log.read(columns, last, values=wanted).join(late, "product_id")), "decided-calls")
            calls = calls.unionByName(before.where("seq > _from").select(*calls.columns))
            held = before.where("seq < _from").groupBy("product_id").agg(F.max_by("stock_after", "seq").alias("_held"))
            opening = products.select("product_id", F.col("units_in_stock").alias("_opening"))
            stock = stock.join(late, "product_id", "left").join(held, "product_id", "left").join(opening, "product_id") \
                .withColumn("units_in_stock", F.when(F.col("_from").isNull(), F.col("units_in_stock"))
                            .otherwise(F.coalesce("_held", "_opening"))).select(*stock.columns)
        stock = materialize(stock, "stock-before")
        decided = materialize(orders.place_decisions(calls.withColumn("action", F.lit("place")), stock), "decisions")
        fresh = decided
        if before is not None:                           # what did not change is not published again
            same = before.select("seq", "accepted", "stock_after")
            fresh = decided.join(same, ["seq", "accepted", "stock_after"], "left_anti")
        version = F.lit(batch_id).cast("long").alias("version")
        ledger.write("outcomes", batch_id, orders.place_outcomes(fresh, products).select("*", version))
        log.append(batch_id, fresh.where("_known").select(*DECIDED, version))
        seen = decided.groupBy("product_id").agg(F.max("seq").alias("_seen"))
        moved = stock_after_run(stock, decided).join(seen, "product_id", "left") \
            .withColumn("last_seq", F.greatest("last_seq", "_seen"))
        manifest = state.replace(batch_id, touched, moved)
        ledger.commit(batch_id, {"buckets": manifest, **log.commit_meta(batch_id, last, columns)})

    run_available(actions_stream, handle, f"{root}/_checkpoint")
    return ledger


def stream_stock(spark: SparkSession, ledger: BatchLedger, products: DataFrame,
                 buckets: int = 64) -> DataFrame:
    """Products with the stock the placement stream has left so far."""
    state = _stock_state(ledger, products, buckets)
    current = state.rows(state.manifest()).select("product_id", F.col("units_in_stock").alias("_stock"))
    return (products.join(current, "product_id", "left")
            .select(*[F.col("_stock").alias(c) if c == "units_in_stock" else F.col(c)
                      for c in products.columns]))


def stream_lines(ledger: BatchLedger, products: DataFrame, lines: DataFrame, buckets: int = 64) -> DataFrame:
    """Order lines with one for each call that stands as placed, numbered as the batch placement does."""
    log = PartitionedLog(ledger, "_bucket", _stock_state(ledger, products, buckets).bucket_of)
    decided = log.read([*DECIDED, "version"], ledger.last())
    if decided is None:
        return lines
    return lines.unionByName(orders.new_lines(_latest(decided), products, orders.max_line_id(lines)))


def customer_orders_stream(spark: SparkSession, lines_stream: DataFrame, headers: DataFrame,
                           products: DataFrame, dim_customer: DataFrame, root: str) -> DataFrame:
    """Append report rows per micro-batch of arriving lines (stream-static inner joins).

    The Parquet sink and its checkpoint make the output exactly-once across
    restarts. Returns the sink's rows.
    """
    report = reports.customer_orders(headers, lines_stream, products, dim_customer)
    query = (report.writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/_checkpoint")
             .option("path", f"{root}/rows")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(report.schema).parquet(f"{root}/rows").select(*report.columns)


def committed_rows(ledger: BatchLedger, table: str, columns: list[str], empty) -> DataFrame:
    """The committed rows of ``table``, each call's newest version; ``empty()`` gives the frame when none exist."""
    rows = ledger.read(table)
    if rows is None:
        return empty()
    return (_latest(rows) if "version" in rows.columns else rows).select(*columns)
