"""Find every window of a text that occurs anywhere else, without comparing texts pairwise.

A text is a row of units (words or bytes). Every window of ``window`` units is
filed under its anchor: of the runs of ``gram`` units in it, the first with the
smallest fingerprint. Equal windows have equal anchors wherever they stand, and
neighbouring windows mostly share theirs, so a text falls into overlapping
pieces, about one for each half window, that hold each window once.

1. Count anchors. A piece whose anchor occurs once has no repeated window.
2. Equal pieces of an anchor are searched as two and share what is found, so
   that very many copies never meet in one task.
3. The pieces of an anchor meet in a shard, where the caller's ``search``
   locates the windows that repeat. An anchor with very many different pieces
   would fill its shard; such pieces are filed again under anchors of twice the
   length, as often as needed, and so spread over all shards.

Texts are told apart by a 64-bit fingerprint of id and text and by their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.flat import TABLE, range_hashes, text_batches, words_of
from ledgerkit.llm.store import stored

SHARD_BYTES = 1 << 20
CROWDED = 2000
# (pieces, their anchors) -> repeated spans as arrays of piece, first unit and unit after the last.
Search = Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Units:
    """What a text is made of, and how long a window and an anchor's run are."""

    words: bool
    window: int
    gram: int

    def values(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A number for each unit of all texts, and where each text begins and the last ends."""
        if self.words:
            w = words_of(texts)
            return w.hashes(), w.first
        return (TABLE[np.frombuffer(b"".join(texts), dtype=np.uint8)],
                np.cumsum([0, *map(len, texts)]))

    def split(self, text: bytes) -> list[bytes] | bytes:
        return text.split() if self.words else text

    def join(self, units: list[bytes] | bytes) -> bytes:
        return b" ".join(units) if self.words else units


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each ``span`` neighbouring values."""
    held = 1
    while held < span:
        step = min(held, span - held)
        values = np.minimum(values[:-step], values[step:])
        held += step
    return values


def pieces(units: Units, texts: list[bytes]) -> dict[str, np.ndarray]:
    """Pieces of all texts: ``text``, ``at`` (first unit), ``starts`` (windows), ``anchor``, ``content``."""
    values, first = units.values(texts)
    size, n = units.window, len(values)
    if n < size:
        return dict.fromkeys(("text", "at", "starts", "anchor", "content"), np.zeros(0, dtype=np.int64))
    grams = range_hashes(values, np.arange(n - units.gram + 1), np.arange(units.gram, n + 1))
    anchor = lowest(grams, size - units.gram + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(first))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + size <= first[1:][text])
    passed = (grams[:len(anchor)] == anchor)[start]      # the next window has another anchor
    anchor, text = anchor[start], text[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = passed[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    starts = np.diff(np.append(head, len(start)))
    at = start[head]
    return {"text": text[head], "at": at - first[text[head]], "starts": starts,
            "anchor": anchor[head].view(np.int64),
            "content": range_hashes(values, at, at + starts + size - 1).view(np.int64)}


def _filed(docs: DataFrame, units: Units) -> DataFrame:
    """All pieces of ``docs`` (``doc``, ``size``, ``text``), without their texts."""
    names = ["at", "starts", "anchor", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            found = pieces(units, texts)
            own = pa.array(found["text"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(own), batch.column("size").take(own),
                 pa.array(found["at"], pa.int32()), pa.array(found["starts"], pa.int32()),
                 pa.array(found["anchor"]), pa.array(found["content"])], ["doc", "size", *names])

    return docs.mapInArrow(run, "doc long, size int, at int, starts int, anchor long, content long")


def _texts(docs: DataFrame, wanted: DataFrame, units: Units) -> DataFrame:
    """The text of each piece in ``wanted``: ``anchor``, ``content``, ``copies``, ``crowded``, ``piece``.

    Pieces of a repeated row may come more than once.
    """
    names = ["anchor", "content", "copies", "crowded"]
    lists = wanted.groupBy("doc", "size").agg(F.collect_list(F.struct("at", "starts", *names)).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch, texts in text_batches(batches, "text"):
            out: list[tuple] = []
            keys = zip(batch.column("doc").to_pylist(), batch.column("size").to_pylist())
            for key, text, cuts in zip(keys, texts, batch.column("cuts").to_pylist()):
                if key in seen:
                    continue
                seen.add(key)
                whole = units.split(text)
                out += [(*(c[n] for n in names), units.join(
                    whole[c["at"]:c["at"] + c["starts"] + units.window - 1])) for c in cuts]
            columns = zip(*out) if out else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), [*names, "piece"])

    return docs.join(lists, ["doc", "size"]).mapInArrow(
        run, "anchor long, content long, copies int, crowded boolean, piece binary")


def _crowded_spans(texts: DataFrame, units: Units, search: Search) -> DataFrame:
    """Repeated spans of pieces whose anchor has very many, filed again under anchors of twice the length."""
    keyed = texts.select("anchor", "content", "copies", F.xxhash64("anchor", "content").alias("doc"),
                         F.octet_length("piece").alias("size"), F.col("piece").alias("text"))
    twice = keyed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc", "size", "text")
    spans = repeated_spans(twice, replace(units, gram=min(2 * units.gram, units.window)), search)
    return keyed.select("anchor", "content", "doc", "size").distinct().join(spans, ["doc", "size"]).select(
        "anchor", "content", F.inline("spans"))


def repeated_spans(docs: DataFrame, units: Units, search: Search) -> DataFrame:
    """For each ``doc`` and ``size`` with repeated windows, ``spans``: their first and end units."""
    filed = _filed(docs, units)
    # Written first: a join of two plain shuffles is one whose hot anchors Spark can split.
    recurring = stored(filed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").drop("n"),
                       "recurring-anchors")
    found = stored(filed.join(recurring, "anchor"), "recurring-pieces")
    kinds = stored(found.groupBy("anchor", "content").agg(
        F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"),
        F.min(F.struct("doc", "size", "at", "starts")).alias("one")), "distinct-pieces")
    crowds = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > CROWDED)
                    .select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    wanted = kinds.join(crowds, "anchor", "left").select(
        "anchor", "content", "copies", F.coalesce("crowded", F.lit(False)).alias("crowded"), "one.*")
    texts = stored(_texts(docs, wanted, units), "piece-texts")
    held = texts.where(~F.col("crowded"))
    total = held.agg(F.coalesce(F.sum(F.octet_length("piece") * F.col("copies")), F.lit(0))).first()[0]

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "content"])
        rows = rows.loc[rows.index.repeat(rows["copies"])]
        piece, a, b = search(rows["piece"].tolist(), rows["anchor"].to_numpy())
        return rows[["anchor", "content"]].iloc[piece].assign(a=a, b=b).drop_duplicates()

    spans = held.groupBy(F.pmod("anchor", F.lit(total // SHARD_BYTES + 1))).applyInPandas(
        shard, "anchor long, content long, a int, b int")
    if units.gram < units.window and not crowds.isEmpty():
        spans = spans.unionByName(_crowded_spans(texts.where("crowded"), units, search))
    # Written first, as above: pieces with very many copies can be split.
    return found.join(stored(spans, "repeated-spans"), ["anchor", "content"]).select(
        "doc", "size", (F.col("at") + F.col("a")).alias("a"), (F.col("at") + F.col("b")).alias("b")).groupBy(
        "doc", "size").agg(F.collect_set(F.struct("a", "b")).alias("spans"))


def drop_repeats(docs: DataFrame, units: Units, search: Search, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept`` for every row.

    Every unit in a window that also starts elsewhere is removed, judged on the
    input; ``kept`` is what is left, as bytes. Repeated rows are copies of each
    other. Null texts are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("doc"),
                        F.octet_length(text).alias("size"), text.alias("text"))
    spans = repeated_spans(keyed.drop("id"), units, search)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            rows = [_without(units, t, s) for t, s in zip(texts, batch.column("spans").to_pylist())]
            n, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (n, removed, runs)),
                 pa.array(kept, pa.binary())], ["id", "n_units", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, ["doc", "size"], "left").select("id", "text", "spans").mapInArrow(
        run, f"id {kind}, n_units long, n_removed long, n_spans long, kept binary") \
        .withColumnRenamed("id", id_col)


def _without(units: Units, text: bytes, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    whole = units.split(text)
    kept, at, runs, removed = whole[:0], 0, 0, 0
    for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
        if a > at or not runs:
            kept += whole[at:a]
            runs += 1
        removed += max(0, b - max(a, at))
        at = max(at, b)
    return len(whole), removed, runs, units.join(kept + whole[at:])
