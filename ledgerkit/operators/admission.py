"""Stock admission: decide calls one at a time in ``seq`` order while stock lasts.

A call is admitted when the product's current stock covers its quantity;
then the stock falls by the quantity (negative quantities raise it). A
rejected call uses no stock, so a later, smaller call may pass: stock 10 with
calls 6, 6, 4 admits the first and the third. A running sum alone gets this
wrong.

Most products have few calls. Theirs are decided one after another in a single
pass, with the products spread over the tasks. A product with more calls than
a chunk holds (``busy_products``) is decided in two phases, both parallel
within the product.

1. Head. While every call is admitted, the stock before call j is
   ``S - cum(j-1)``, and call j passes iff ``S >= cum(j)``. So all calls up to
   the first j with ``max(cum(1..j)) > S`` are admitted. ``prefix_scan``
   computes the running sum and its running maximum in seq-range chunks.
2. Tail. From the first rejection on, decisions depend on each other. Each
   seq chunk is folded from a guessed start stock, all chunks at once. Starts
   soon lead to the same stock (once it runs out, earlier differences are
   forgotten), so most chunks end as they would from their true start. A chunk's
   end is the next one's start; where it is not the one that was guessed, the
   product's chunks are folded again from there, and from the second time on
   neighbouring chunks are joined first. The passes are thus bounded by the
   logarithm of the number of chunks, whatever the stock.

All folds stream sorted rows with constant state, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators.scan import DEFAULT_ROWS_PER_CHUNK, plan_chunks, prefix_scan
from ledgerkit.session import materialize

DECISION_COLUMNS = ["_stock0", "_known", "accepted", "stock_after"]


def _folded(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bool], list[int]]]:
    """Rows sorted by (product, group, seq), which calls pass, and the stock after each, from every group's start."""
    key, stock = None, 0
    for pdf in batches:
        accepted, after = [], []
        columns = ["product_id", "_group", "_cand", "_forced", "_q", "_start"]
        for product, group, cand, forced, q, start in zip(*[pdf[c].tolist() for c in columns]):
            if key != (product, group):
                key, stock = (product, group), start
            passes = cand and (forced or stock >= q)
            if passes:
                stock -= q
            accepted.append(passes)
            after.append(stock)
        yield pdf, accepted, after


def _decisions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf, accepted, after in _folded(batches):
        yield pdf.assign(accepted=accepted, stock_after=after)


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stock after the last row of each (product, group), known once the next one begins."""
    last = None
    for pdf, _, after in _folded(batches):
        ends = pdf[["product_id", "_group"]].assign(_end=after)
        if last is not None:
            ends = pd.concat([last, ends])
        ends = ends.drop_duplicates(["product_id", "_group"], keep="last")
        last = ends.tail(1)
        yield ends.iloc[:-1]
    if last is not None:
        yield last


def _first_starts(rows: DataFrame) -> DataFrame:
    """Per product and chunk, a guess of the stock before it: what is left if calls pass until none is."""
    chunks = rows.groupBy("product_id", "_chunk").agg(
        F.min(F.struct("seq", (F.col("_stock0") - F.col("_cum") + F.col("_q")).alias("stock"))).alias("_first"),
        F.sum("_q").alias("_used"))
    by_chunk = Window.partitionBy("product_id").orderBy("_chunk")
    before = F.sum("_used").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    opening = F.first("_first.stock").over(by_chunk)
    return chunks.select("product_id", "_chunk", F.col("_chunk").alias("_group"),
                         F.when(before.isNull(), opening).otherwise(F.greatest(opening - before, F.lit(0))).alias("_start"))


def _true_starts(rows: DataFrame) -> DataFrame:
    """Per product and chunk, its group of chunks and the stock before that group.

    Products whose tail lies in one chunk need no pass.
    """
    starts = materialize(_first_starts(rows), "tail-starts")
    settled, shift = [], 0
    while True:
        split = starts.groupBy("product_id").agg(F.countDistinct("_group").alias("_n")).where("_n > 1").select("product_id")
        settled.append(starts.join(split, "product_id", "left_anti"))
        open_starts = starts.join(split, "product_id")
        if open_starts.isEmpty():
            break
        ends = _in_order(rows.select("product_id", "_chunk", "seq", "_cand", "_forced", "_q").join(
            open_starts, ["product_id", "_chunk"])).mapInPandas(_ends, "product_id long, _group long, _end long")
        found = open_starts.groupBy("product_id", "_group").agg(F.first("_start").alias("_start")).join(
            ends, ["product_id", "_group"])
        by_group = Window.partitionBy("product_id").orderBy("_group")
        found = found.withColumn("_true", F.coalesce(F.lag("_end").over(by_group), "_start")) \
            .withColumn("_right", F.min(F.col("_true") == F.col("_start")).over(Window.partitionBy("product_id")))
        checked = materialize(open_starts.drop("_start").join(
            found.select("product_id", "_group", F.col("_true").alias("_start"), "_right"), ["product_id", "_group"]),
            "tail-starts")
        settled.append(checked.where("_right").select(*starts.columns))
        merged = F.shiftright("_group", shift)
        first = F.first("_start").over(Window.partitionBy("product_id", merged).orderBy("_group"))
        starts = checked.where(~F.col("_right")).select("product_id", "_chunk", merged.alias("_group"), first.alias("_start"))
        shift = 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("product_id", "_group").sortWithinPartitions("product_id", "_group", "seq")


def _decide_tail(tail: DataFrame, chunk_of) -> DataFrame:
    """Accepted flag and stock after every tail row (see the module text)."""
    rows = tail.withColumn("_chunk", chunk_of(F.col("seq")))
    with_start = rows.join(_true_starts(rows), ["product_id", "_chunk"])
    out_schema = T.StructType(with_start.schema.fields + [
        T.StructField("accepted", T.BooleanType()), T.StructField("stock_after", T.LongType())])
    return _in_order(with_start).mapInPandas(_decisions, out_schema).drop("_chunk", "_group", "_start")


def busy_products(calls: DataFrame, most: int) -> list[int]:
    """Products with more than ``most`` calls, so at most one for each ``most`` rows."""
    busy = calls.where("product_id IS NOT NULL").groupBy("product_id").count().where(F.col("count") > most)
    return [r["product_id"] for r in busy.collect()]


def is_busy(busy: list[int]) -> Column:
    return F.coalesce(F.col("product_id").isin(busy), F.lit(False))


def values_of(batch: pa.RecordBatch, columns: list[str]) -> list[list]:
    """Columns of numbers, flags or texts without nulls as lists, null numbers and flags as None.

    Whole columns are converted at once, which ``to_pylist`` does value by value.
    """
    return [batch.column(c).to_pandas(integer_object_nulls=True).tolist() for c in columns]


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide the calls of one product after another; ``_first`` marks where a product begins."""
    stock = None
    for batch in batches:
        accepted, after = [], []
        columns = ["_first", "_stock0", "quantity", "_forced"]
        for first, start, quantity, forced in zip(*values_of(batch, columns)):
            if first:
                stock = start
            passes = stock is not None and quantity is not None and (forced or stock >= quantity)
            if passes:
                stock -= quantity
            accepted.append(passes)
            after.append(stock)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(accepted, pa.bool_()), pa.array(after, pa.int64())],
                                         [*batch.schema.names, "accepted", "stock_after"])


def in_product_order(rows: DataFrame, products: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with the stock before the run, ``_stock0``, each product's together and in ``order``.

    ``_first`` marks a product's first row.
    """
    stock = products.select("product_id", F.col("units_in_stock").cast("long").alias("_stock0"))
    turn = F.row_number().over(Window.partitionBy("product_id").orderBy(*order))
    return rows.join(stock, "product_id", "left").withColumn("_first", turn == 1)


def admit(calls: DataFrame, products: DataFrame, rows_per_chunk: int | None = None,
          forced: str | None = None) -> DataFrame:
    """Decide every call against the stock left by the calls before it.

    ``calls`` needs seq (unique), product_id and quantity; ``products`` needs
    product_id and units_in_stock. Adds ``_stock0`` (stock before the run),
    ``_known`` (product exists with known stock), ``accepted`` and
    ``stock_after`` (stock after the call; null when not ``_known``). Calls
    with a null quantity are never accepted and leave the stock as it is.
    Calls whose column ``forced`` is true take their quantity whatever the stock.
    """
    chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    busy = busy_products(calls, chunk)
    few = calls.where(~is_busy(busy)) if busy else calls
    rows = in_product_order(few.withColumn("_forced", F.col(forced) if forced else F.lit(False)), products, "seq")
    schema = T.StructType(rows.schema.fields + [
        T.StructField("accepted", T.BooleanType()), T.StructField("stock_after", T.LongType())])
    decided = rows.mapInArrow(_one_by_one, schema).withColumn("_known", F.col("_stock0").isNotNull()) \
        .withColumn("stock_after", F.col("stock_after").cast("int")).select(*calls.columns, *DECISION_COLUMNS)
    if not busy:
        return decided
    return decided.unionByName(_admit_in_chunks(calls.where(is_busy(busy)), products, chunk, forced))


def _admit_in_chunks(calls: DataFrame, products: DataFrame, rows_per_chunk: int, forced: str | None) -> DataFrame:
    """``admit`` for products with very many calls, in two phases (see the module text)."""
    stock = products.select("product_id", F.col("units_in_stock").cast("long").alias("_stock0"))
    j = calls.join(stock, "product_id", "left")
    known = F.col("_stock0").isNotNull()
    unknown = (j.where(~known)
               .withColumn("_known", F.lit(False))
               .withColumn("accepted", F.lit(False))
               .withColumn("stock_after", F.lit(None).cast("long")))
    known_rows = j.where(known)
    # No call can take more than the opening stock plus every raise the
    # product's calls could bring, so larger calls are rejected whatever the
    # order: they leave the stock alone and never start a tail.
    raises = (known_rows.where(F.col("quantity") < 0).groupBy("product_id")
              .agg(F.sum(-F.col("quantity").cast("long")).alias("_raises")))
    ceiling = F.col("_stock0") + F.coalesce(F.col("_raises"), F.lit(0))
    valid = (known_rows.join(raises, "product_id", "left")
             .withColumn("_forced", F.col(forced) if forced else F.lit(False))
             .withColumn("_cand", F.col("quantity").isNotNull()
                         & (F.col("_forced") | (F.col("quantity").cast("long") <= ceiling)))
             .withColumn("_checked", F.col("_cand") & ~F.col("_forced"))
             .withColumn("_q", F.when(F.col("_cand"), F.col("quantity")).otherwise(F.lit(0))
                         .cast("long"))
             .drop("_raises"))
    plan = plan_chunks(calls, "seq", rows_per_chunk)
    # Head and tail both read the scan: write it once instead of running it twice.
    scanned = materialize(prefix_scan(valid, ["product_id"], "seq", "_q", max_flag="_checked",
                                      plan=plan), "admission-scan")
    in_tail = F.coalesce(F.col("_peak") > F.col("_stock0"), F.lit(False))
    head = (scanned.where(~in_tail)
            .withColumn("accepted", F.col("_cand"))
            .withColumn("stock_after", F.col("_stock0") - F.col("_cum")))
    tail = _decide_tail(scanned.where(in_tail), plan.chunk_of)
    decided = head.unionByName(tail).withColumn("_known", F.lit(True))
    keep = calls.columns + DECISION_COLUMNS
    return (decided.select(*keep).unionByName(unknown.select(*keep))
            .withColumn("stock_after", F.col("stock_after").cast("int")))


def stock_after_run(products: DataFrame, decisions: DataFrame) -> DataFrame:
    """Products with stock lowered by the summed quantity of their accepted calls.

    A partial aggregate per product runs before the shuffle, so a hot product
    adds one row per task, not one per call.
    """
    used = (decisions.where(F.col("accepted"))
            .groupBy("product_id").agg(F.sum("quantity").alias("_used")))
    joined = products.join(used, "product_id", "left")
    stock = (F.col("units_in_stock") - F.coalesce(F.col("_used"), F.lit(0))).cast("int")
    return joined.select(*[stock.alias(c) if c == "units_in_stock" else F.col(c)
                           for c in products.columns])


def number_new_rows(rows: DataFrame, order: str, base: int, id_col: str = "line_id",
                    rows_per_chunk: int | None = None) -> DataFrame:
    """Give each row ``base + 1 + its index in `order```: deterministic, collision-free ids."""
    counted = rows.withColumn("_one", F.lit(1).cast("long"))
    kwargs = {"rows_per_chunk": rows_per_chunk} if rows_per_chunk else {}
    scanned = prefix_scan(counted, [], order, "_one", **kwargs)
    return scanned.withColumn(id_col, F.lit(base).cast("long") + F.col("_cum")).drop("_one", "_cum")
