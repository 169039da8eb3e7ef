"""Shards of near equal size, cut at splitters found from a size-weighted sample.

Rows are ordered by the hash of their text, so that equal texts lie together.
A bounded sample, drawn in proportion to size, gives the quantiles at which
the order is cut into many ranges. A range that turns out too large (one text
may make up a third of all rows) is subdivided by a hash of the row. Exact
sizes of the ranges then place each row in its shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.store import stored

RANGE_ROWS = 500_000


def splitters(rows: DataFrame, total: int, ranges: int, per_range: int = 32) -> np.ndarray:
    """Quantiles of ``place``, weighted by ``size``, from about ``ranges * per_range`` sampled rows.

    Whether a row is drawn depends on its own hash alone, so a repeated task
    draws the same rows.
    """
    draw = (F.xxhash64("row", F.lit("draw")) / F.lit(2.0 ** 64)) + 0.5
    sample = rows.where(draw < F.col("size") * (ranges * per_range / max(total, 1)))
    places = np.sort(np.array([r[0] for r in sample.select("place").collect()], dtype=np.int64))
    if not len(places):
        return places
    return np.unique(places[np.arange(1, ranges) * len(places) // ranges])


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards of near equal bytes.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot``, the gapless place in the shard. Null texts have size
    one. Repeated rows keep a place each. No two shards differ by more than the
    largest document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("place"))
        .withColumn("row", F.xxhash64("id", "place", F.lit("row"))), "shard-rows")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(8 * shards, math.ceil(n / RANGE_ROWS))
    cuts = splitters(rows, total, ranges)

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), side="right").astype("int32"))

    rows = rows.withColumn("range", range_of("place"))
    full = rows.groupBy("range").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    parts = F.ceil(F.greatest(F.col("held") * ranges / max(total, 1), F.col("n") * ranges / max(n, 1)))
    parts = {r["range"]: r["parts"] for r in full.select("range", parts.alias("parts")).collect()}
    share = np.array([parts.get(i, 1) for i in range(len(cuts) + 1)], dtype=np.int64)
    first = np.concatenate(([0], np.cumsum(share)))

    @F.pandas_udf("long")
    def cell_of(where: pd.Series, row: pd.Series) -> pd.Series:
        at = where.to_numpy()
        return pd.Series(first[at] + np.mod(row.to_numpy(), share[at]))

    cells = rows.withColumn("cell", cell_of("range", "row"))
    sums = sorted(cells.groupBy("cell").agg(F.sum("size"), F.count("*")).collect())
    ahead = rows.sparkSession.createDataFrame(
        [(cell, sum_, count) for (cell, _, _), sum_, count in zip(
            sums, np.cumsum([0] + [s[1] for s in sums]).tolist(),
            np.cumsum([0] + [s[2] for s in sums]).tolist())],
        "cell long, bytes_ahead long, rows_ahead long")
    order = Window.partitionBy("cell").orderBy("place", "row", "id", "size")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        cells.withColumn("bytes_before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("rows_before", F.row_number().over(order) - 1)
        .join(F.broadcast(ahead), "cell")                # one row per cell, a count set by `ranges`
        .select("id", "size", "text_crc32",
                F.floor((F.col("bytes_ahead") + F.col("bytes_before")) * shards / max(total, 1))
                .cast("int").alias("shard"),
                (F.col("rows_ahead") + F.col("rows_before")).alias("nth")), "shard-places")
    opens = placed.groupBy("shard").agg(F.min("nth").alias("opens"))
    return (placed.join(F.broadcast(opens), "shard")     # one row per shard
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("nth") - F.col("opens")).alias("slot")))
