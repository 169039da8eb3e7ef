"""Ordered prefix scans that stay parallel when one key holds most rows.

A window ``partitionBy(key).orderBy(seq)`` puts all rows of a key into one
task. Here the rows are first cut into chunks of ``seq`` ranges; each chunk is
scanned by its own window, the per-chunk totals (a small table: keys x
chunks) are scanned per key, and the chunk offsets are joined back. The
result is the exact running sum (and running maximum of that sum over flagged
rows) with the work spread over all chunks of a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ROWS_PER_CHUNK = 1_000_000
PIECES = 256


@dataclass(frozen=True)
class ChunkPlan:
    """Cuts an ordering column before each of ``limits``, which ascend; ``high`` is its greatest value."""
    limits: tuple[int, ...] = ()
    high: int | None = None

    def chunk_of(self, order: Column) -> Column:
        """The number of limits up to ``order``, by binary search."""
        if not self.limits:
            return F.lit(0).cast("long")
        limits = F.split(F.lit(",".join(map(str, self.limits))), ",").cast("array<long>")
        steps = [1 << i for i in reversed(range(len(self.limits).bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
            F.get(limits, at + step - 1) <= order, at + step).otherwise(at)).cast("long")

    def end_of_first(self) -> int | None:
        """The greatest value that belongs to the first chunk."""
        return self.limits[0] - 1 if self.limits else self.high


def plan_chunks(df: DataFrame, order: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> ChunkPlan:
    """Pick chunk limits so that chunks hold about ``rows_per_chunk`` rows, however ``order`` is spread.

    One aggregate finds the limits of 256 pieces with equal numbers of rows;
    chunk limits are interpolated between them. Values far from the others
    thus stretch one piece and leave the rest even.
    """
    grid = [i / PIECES for i in range(PIECES + 1)]
    stats = df.agg(F.count(order).alias("n"), F.min(order).alias("low"), F.max(order).alias("high"),
                   F.percentile_approx(order, grid).alias("pieces")).first()
    if not stats["n"]:
        return ChunkPlan()
    chunks = -(-stats["n"] // max(1, rows_per_chunk))
    cuts = np.interp(np.arange(1, chunks) / chunks, grid, stats["pieces"])
    limits = {int(c) + 1 for c in cuts if stats["low"] <= int(c) < stats["high"]}
    return ChunkPlan(tuple(sorted(limits)), stats["high"])


def prefix_scan(df: DataFrame, keys: list[str], order: str, value: str,
                max_flag: str | None = None, plan: ChunkPlan | None = None,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``_cum`` (running sum of ``value`` per key in ``order``, current row included).

    With ``max_flag``, also add ``_peak``: the running maximum of ``_cum`` over
    the rows where ``max_flag`` is true (null before the first such row).
    ``order`` must be unique within a key. ``keys`` may be empty for one
    global scan.
    """
    plan = plan or plan_chunks(df, order, rows_per_chunk)
    cut = df.withColumn("_chunk", plan.chunk_of(F.col(order)))
    upto = (Window.partitionBy(*keys, "_chunk").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = cut.withColumn("_lcum", F.sum(value).over(upto))
    chunk_aggs = [F.sum(value).alias("_ctot")]
    if max_flag:
        flagged = F.when(F.col(max_flag), F.col("_lcum"))
        rows = rows.withColumn("_lpeak", F.max(flagged).over(upto))
        chunk_aggs.append(F.max(flagged).alias("_cpeak"))
    # Sums alone need no order: they are taken before the rows are sorted.
    chunks = (rows if max_flag else cut).groupBy(*keys, "_chunk").agg(*chunk_aggs)
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_ctot").over(before), F.lit(0)))
    cols = [*keys, "_chunk", "_off"]
    if max_flag:
        chunks = chunks.withColumn("_prev_peak",
                                   F.max(F.col("_off") + F.col("_cpeak")).over(before))
        cols.append("_prev_peak")
    chunks = chunks.select(*cols)
    if not keys:
        # One row per chunk: bounded by the chunk plan, so it is broadcast.
        chunks = F.broadcast(chunks)
    # With keys the table has one row per (key, chunk); adaptive execution
    # broadcasts it when its shuffle stage turns out small.
    out = rows.join(chunks, [*keys, "_chunk"]).withColumn("_cum", F.col("_off") + F.col("_lcum"))
    if max_flag:
        out = out.withColumn("_peak", F.greatest(F.col("_prev_peak"),
                                                 F.col("_off") + F.col("_lpeak")))
        out = out.drop("_lpeak", "_prev_peak")
    return out.drop("_chunk", "_lcum", "_off")


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   chunk: Column) -> DataFrame:
    """Add ``_prev`` (``value`` of the previous row per key in ``order``) and ``_has_prev``.

    Rows are cut into chunks by ``chunk`` (which must not decrease along
    ``order``); each chunk is ordered by its own window, and the first row of
    a chunk takes the last value of the key's previous non-empty chunk from a
    small per-chunk table.
    """
    rows = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = (rows.withColumn("_lprev", F.lag(value).over(w))
            .withColumn("_first", F.row_number().over(w) == 1))
    last = rows.groupBy(*keys, "_chunk").agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_clast"))
    before = Window.partitionBy(*keys).orderBy("_chunk")
    last = (last.withColumn("_cprev", F.lag("_clast").over(before))
            .withColumn("_cany", F.lag(F.lit(1)).over(before).isNotNull())
            .select(*keys, "_chunk", "_cprev", "_cany"))
    out = rows.join(last, [*keys, "_chunk"])
    return (out.withColumn("_prev", F.when(F.col("_first"), F.col("_cprev"))
                           .otherwise(F.col("_lprev")))
            .withColumn("_has_prev", ~F.col("_first") | F.col("_cany"))
            .drop("_chunk", "_lprev", "_first", "_cprev", "_cany"))


def running_max_before(df: DataFrame, keys: list[str], order: list, value: str,
                       chunk: Column) -> DataFrame:
    """Add ``_max_before``: the greatest ``value`` among the key's earlier rows in ``order``.

    Null for a key's first row. As in ``previous_value``, rows are cut into
    chunks by ``chunk`` (not decreasing along ``order``), so a key with very
    many rows is scanned by many tasks.
    """
    rows = df.withColumn("_chunk", chunk)
    earlier = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_lmax", F.max(value).over(earlier))
    per_chunk = rows.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_chunk = (per_chunk.withColumn("_pmax", F.max("_cmax").over(before))
                 .select(*keys, "_chunk", "_pmax"))
    out = rows.join(per_chunk, [*keys, "_chunk"])
    return (out.withColumn("_max_before", F.greatest(F.col("_lmax"), F.col("_pmax")))
            .drop("_chunk", "_lmax", "_pmax"))
