"""Pack tokenized documents into training sequences of fixed length.

A document longer than a sequence is cut: its pieces are full but for the
first. Full pieces are sequences by themselves. The others are placed by
best fit with a fixed number of open sequences; when one more is needed, the
fullest is closed.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.flat import text_batches
from ledgerkit.llm.store import stored

SEQUENCE = 2048
# How byte-level BPE splits a text before it joins bytes; tokens never span two parts.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Nor do they join across a space that a visible character follows.
JOINT = re.compile(r" (?=\S)")
WIDE_SPACE = re.compile(r" \s")
CACHED = 1_000_000


class Encoder:
    """Byte-level BPE ids as little-endian 32-bit numbers.

    Most words recur, so the ids of each space-separated part are kept, up to
    ``CACHED`` of them. The tokenizer's JSON file, beside the ranks and of the
    same name, lists added tokens such as ``<|endoftext|>``: each is one id
    wherever it stands in a text, and the text around it is encoded apart.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.width[list(ranks.values())] = [len(token) for token in ranks]
        self.known: dict[str, bytes] = {}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.added = {token["content"]: np.array([token["id"]], dtype="<u4").tobytes() for token in added}
        names = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(names) or '(?!)'})")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.bpe.encode_ordinary(text), dtype="<u4")

    def learn(self, words: list[str]) -> None:
        """Encode words, each after a space, in one go and remember their ids."""
        ids = self._ids("".join([" " + w for w in words]))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        at = [0, *(4 * np.searchsorted(np.cumsum(self.width[ids]), ends) + 4).tolist()]
        raw = ids.tobytes()
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, at, at[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        cuts = [self.names.split(t) for t in texts]      # text and added token in turn
        plain = iter(self._plain([t for one in cuts for t in one[::2]]))
        return [b"".join([self.added[t] if i % 2 else next(plain) for i, t in enumerate(one)]) for one in cuts]

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens."""
        parts = [(JOINT.split(t) if WIDE_SPACE.search(t) else t.split(" ")) for t in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        new = {w for part in parts for w, ids in zip(part[1:], map(self.known.get, part[1:])) if ids is None}
        if new:
            self.learn(list(new))
        known = self.known.__getitem__
        return [self._ids(part[0]).tobytes() + b"".join(map(known, part[1:])) for part in parts]


@functools.cache
def encoder(ranks_file: str) -> Encoder:
    return Encoder(ranks_file)


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` ids: all of ``size`` but for the first."""
    edges = [0, *range(n % size or size, n + 1, size)]
    return list(zip(edges, np.diff(edges).tolist()))


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` for each piece of each document.

    ``ranks_file`` holds the vocabulary, a base64 token and its rank on each line;
    the tokenizer's JSON file stands beside it.
    ``end_id`` follows every document, so an empty or null text has one id.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            rows, which = [], []
            for i, ids in enumerate(encoder(ranks_file).encode([t.decode() for t in texts])):
                ids += end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    which.append(i)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(which, pa.int64())), pa.array(columns[0], pa.int32()),
                 *map(pa.array, columns[1:])], ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], size: int = SEQUENCE, open_bins: int = 4096) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, taken in the order given.

    The bits of ``free`` say for which amounts of free space there is an open
    sequence; the lowest one that suffices is the best fit, the lowest of all
    the fullest.
    """
    free, bins, count, made = 0, [[] for _ in range(size + 1)], 0, 0
    where, offset = [], []
    for length in lengths:
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            own = bins[space].pop()
            count -= 1
            if not bins[space]:
                free ^= 1 << space
        else:
            own, space, made = made, size, made + 1
            if count == open_bins:
                fullest = (free & -free).bit_length() - 1
                bins[fullest].pop()
                count -= 1
                if not bins[fullest]:
                    free ^= 1 << fullest
        where.append(own)
        offset.append(size - space)
        if space > length:
            bins[space - length].append(own)
            free |= 1 << (space - length)
            count += 1
    return where, offset


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE, end_id: int = 0, open_bins: int = 4096,
         packer_rows: int = 100_000) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``size`` ids.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Pieces are dealt at random to packers of
    about ``packer_rows`` each, whatever their documents have in common.
    """
    row = F.xxhash64("id", "piece", "ids_crc32", F.monotonically_increasing_id())
    pieces = stored(token_pieces(docs, ranks_file, id_col, text_col, size, end_id)
                    .withColumn("row", row), "token-pieces")
    short = pieces.where(F.col("length") < size)
    packers = max(1, -(-short.count() // packer_rows))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        # In random order, each run of `open_bins` from long to short: short ones fill what is left.
        group = group.sort_values("row", ignore_index=True)
        run = np.arange(len(group)) // open_bins
        group = group.iloc[np.lexsort((-group["length"].to_numpy(), run))]
        where, offset = best_fit(group["length"].tolist(), size, open_bins)
        # Even numbers, apart for each packer; full pieces get the odd ones.
        ids = (group["packer"].to_numpy().astype("int64") << 32) + np.array(where, dtype="int64")
        return group.drop(columns="packer").assign(sequence_id=2 * ids, offset=offset)

    packed = short.withColumn("packer", F.pmod("row", F.lit(packers))).groupBy("packer").applyInPandas(
        fill, f"{fields}, sequence_id long, offset long")
    full = pieces.where(F.col("length") == size).select(
        "*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full).drop("row").withColumnRenamed("id", id_col)
