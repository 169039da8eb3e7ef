"""Hard negatives for contrastive training, found in a sort-tile-recursive packed R-tree.

Spark sorts the vectors by their first component into pages. Each page sorts
its rows by the next two components into leaves with a bounding box each. The
components of a box give the least and the greatest inner product that any
row in it can have with a query. A query takes the boxes with the greatest
possible product first, in growing batches, and leaves out those outside its
window of scores or strictly below the worst row it has to return.

The queries are a stated set, so every page meets every block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.store import stored

PAGE = 1 << 14      # rows of a page
LEAF = 256          # rows under a box
BLOCK = 1 << 10     # queries that search a page at once
NO_ID = np.iinfo(np.int64).max


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, over their common components."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2**53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


@dataclass
class Tree:
    """Rows of a page in the order of their leaves, with the box of each leaf."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Tree:
        """Sort by the second component into slices, and each slice by the third into leaves."""
        leaves = -(-len(rows) // LEAF)
        slice_rows = LEAF * int(np.ceil(np.sqrt(leaves)))
        key = lambda i: rows[:, i] if rows.shape[1] > i else np.zeros(len(rows))
        by_second = np.argsort(key(1), kind="stable")
        part = np.empty(len(rows), dtype=np.int64)
        part[by_second] = np.arange(len(rows)) // slice_rows
        order = np.lexsort((key(2), part))
        rows = rows[order]
        starts = np.arange(0, len(rows), LEAF)
        return cls(ids[order], labels[order], rows,
                   np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts))


@dataclass
class Queries:
    """What to look for: rows by inner product with ``rows``, within a window and by label."""

    rows: np.ndarray
    ids: np.ndarray         # a row with the query's own id is never found
    labels: np.ndarray
    same: bool              # rows with the query's label, or those with another
    low: np.ndarray
    high: np.ndarray


def search(tree: Tree, ask: Queries, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the first ``k`` rows for each query: greatest score first, then smallest id.

    Where there are fewer, the rest has the score minus infinity. Equal rows count once.
    """
    up, down = np.maximum(ask.rows, 0), np.minimum(ask.rows, 0)
    most = (products(up, tree.high) + products(down, tree.low)).astype(np.float64)
    least = products(up, tree.low) + products(down, tree.high)
    most[(most < ask.low[:, None]) | (least > ask.high[:, None])] = -np.inf
    queue = np.argsort(-most, axis=1, kind="stable")
    scores = np.full((len(ask.ids), k), -np.inf)
    found = np.full((len(ask.ids), k), NO_ID)
    taken, step = 0, 1
    while taken < queue.shape[1]:
        boxes = queue[:, taken:taken + step]
        bound = np.take_along_axis(most, boxes, axis=1)
        who, at = np.nonzero((bound > -np.inf) & (bound >= scores[:, -1:]))
        if not len(who):                                 # the boxes that follow have no greater bound
            break
        leaf = boxes[who, at]
        order = np.argsort(leaf, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            _visit(tree, ask, int(leaf[group[0]]), who[group], scores, found)
        taken, step = taken + step, 2 * step
    return scores, found


def _visit(tree: Tree, ask: Queries, leaf: int, who: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
    """Let the queries ``who`` see the rows of a leaf and keep their best ones."""
    rows = slice(leaf * LEAF, (leaf + 1) * LEAF)
    got = products(ask.rows[who], tree.rows[rows])
    one, row = np.nonzero(got >= np.maximum(scores[who, -1], ask.low[who])[:, None])
    score, ids, asker = got[one, row], tree.ids[rows][row], who[one]
    fits = (score > scores[asker, -1]) | (ids < found[asker, -1])
    fits &= (score <= ask.high[asker]) & (ids != ask.ids[asker])
    fits &= (tree.labels[rows][row] == ask.labels[asker]) == ask.same
    one, score, ids = one[fits], score[fits], ids[fits]
    if not len(one):
        return
    k = scores.shape[1]
    some = np.unique(one)
    own = np.concatenate([one, np.repeat(some, k)])
    new_scores = np.concatenate([score, scores[who[some]].ravel()])
    new_ids = np.concatenate([ids, found[who[some]].ravel()])
    order = np.lexsort((new_ids, -new_scores, own))
    own, new_scores, new_ids = own[order], new_scores[order], new_ids[order]
    again = (own[1:] == own[:-1]) & (new_ids[1:] == new_ids[:-1]) & (new_scores[1:] == new_scores[:-1]) \
        & (new_ids[1:] != NO_ID)
    keep = np.append(True, ~again)
    own, new_scores, new_ids = own[keep], new_scores[keep], new_ids[keep]
    place = np.arange(len(own)) - np.searchsorted(own, own)
    first = place < k
    scores[who[own[first]], place[first]] = new_scores[first]
    found[who[own[first]], place[first]] = new_ids[first]


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows of a partition in one: ``data``, in Arrow's own format."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema) as out:
                for part in parts:
                    out.write_batch(part)
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()])], ["data"])

        held, count = [], 0
        for batch in batches:
            while count + batch.num_rows >= size:
                yield one(held + [batch.slice(0, size - count)])
                batch, held, count = batch.slice(size - count), [], 0
            if batch.num_rows:
                held, count = held + [batch], count + batch.num_rows
        if held:
            yield one(held)

    return rows.mapInArrow(pack, "data binary")


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_all().combine_chunks().to_batches()[0]


def _first(pages: DataFrame, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """The first ``k`` rows for every query: its columns ``anchor`` and ``positive``, ``id``, ``score``, ``rank``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, block in zip(batch.column("page"), batch.column("data")):
                page, block = _unpacked(page.as_buffer()), _unpacked(block.as_buffer())
                column = lambda name: block.column(name).to_numpy(zero_copy_only=False)
                tree = Tree.pack(page.column("id").to_numpy(), page.column("label").to_numpy(),
                                 matrix(page.column("vector")))
                scores, found = search(tree, Queries(matrix(block.column("vector")), column("anchor"), column("label"),
                                                     same, column("low"), column("high")), k)
                who, place = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column("anchor")[who]), pa.array(column("positive")[who]),
                     pa.array(found[who, place]), pa.array(scores[who, place].astype(np.int64))],
                    ["anchor", "positive", "id", "score"])

    found = pages.withColumnRenamed("data", "page").crossJoin(_packed(queries, BLOCK)) \
        .mapInArrow(run, "anchor long, positive long, id long, score long").distinct()
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
         scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``anchors`` is a condition on the rows of ``vectors``. Components count as
    ``floor(scale * x)``, so that scores, the inner products with the anchor,
    are whole numbers. An anchor's positives are its first ``positives`` other
    rows of the same label. The negatives of a positive are the first
    ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of what it scores. Greater scores come first, then smaller ids.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Equal rows count once. A vector shorter than others
    has zeros for the rest. Ids and labels are whole numbers.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
                         & ~F.exists(vector_col, bad))
    parts = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
             vector.alias("vector")]
    sorted_rows = rows.select(*parts).repartitionByRange(F.try_element_at("vector", F.lit(1)), "id") \
        .sortWithinPartitions(F.try_element_at("vector", F.lit(1)), "id")
    pages = stored(_packed(sorted_rows, PAGE), "vector-pages")
    asked = stored(rows.where(anchors).select(*parts).distinct().withColumnRenamed("id", "anchor"), "anchors")
    near = stored(_first(pages, asked.withColumns({
        "positive": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}),
        positives, same=True).select("anchor", F.col("id").alias("positive"), F.col("score").alias("near")), "positives")
    windows = asked.join(near, "anchor").withColumns({
        "low": F.ceil(F.col("near") * low / 100).cast("double"), "high": F.floor(F.col("near") * high / 100).cast("double")})
    hard = _first(pages, windows.drop("near"), negatives, same=False)
    return hard.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("near").alias("positive_score"),
        F.col("score").alias("negative_score"))
