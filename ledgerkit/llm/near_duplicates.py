"""Groups of near-duplicate documents by an exact Jaccard join with PartEnum signatures.

A document is the set of its word shingles. Similar sets have similar sizes,
so sets are compared within overlapping bands of size. In a band, two similar
sets differ in at most ``k`` shingles. The domain of shingles is divided into
more than ``k`` parts; at least one part, and in small bands one pair of parts,
must then agree completely. Its content is a signature both sets have.

Equal sets are one from the start. Sets that share a signature meet under its
smallest set, their lead. There, a search from text to text finds which are
connected by similar ones. It gives one link for each text reached, never all
pairs, and no connection is lost.

The sets of a large lead are searched in blocks of bounded size, each together
with the lead, which connects most near copies. Only the sets that are then
still apart from the largest component are compared with those of other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.flat import mix, range_hashes, text_batches, words_of
from ledgerkit.llm.store import stored

PAIRED = 6      # up to so many differences, pairs of parts make the signatures
BLOCK = 1 << 22     # bytes of texts of a block; two blocks are compared at once
SHARD_BYTES = 1 << 20


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as fingerprints, in order, and where each text's begin and the last end.

    A-Z count as lower case. A text of fewer words has one shingle, all of it.
    """
    w = words_of([t.lower() for t in texts])
    count = np.diff(w.first)
    each = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), each)
    start = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each) + w.first[text]
    marks = range_hashes(w.hashes(), start, np.minimum(start + size, w.first[text + 1]))
    order = np.lexsort((marks, text))
    marks, text = marks[order], text[order]
    new = np.ones(len(marks), dtype=bool)
    new[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
    return marks[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_prints(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint for each set."""
    total = np.zeros(len(marks) + 1, dtype=np.uint64)
    np.cumsum(mix(marks), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def signatures(marks: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets: which set, and the signature.

    Two sets with a Jaccard similarity of ``percent`` or more, and not equal,
    have at least one in common.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)
    sets, found = [], []
    for lower in (band - 1, band):
        most = np.floor((100 / percent) ** (lower + 2) + 1e-6)      # the band's largest size
        k = np.floor(2 * most * (100 - percent) / (100 + percent) + 1e-6).astype(np.int64)
        few = k <= PAIRED
        parts = np.where((sizes == 0) | (k == 0), 0, np.where(few, k + 2, k + 2 + k // 10))
        begin = np.cumsum(parts) - parts
        own = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(len(own)) - begin[own]
        used = parts[owner] > 0
        spread = mix(marks[used] + np.uint64(1))
        slot = begin[owner[used]] + (spread % parts[owner[used]].astype(np.uint64)).astype(np.int64)
        low, high = (np.bincount(slot, half.astype(np.float64), minlength=len(own)).astype(np.uint64)
                     for half in (spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32)))
        content = mix(mix(low) + high) + part.astype(np.uint64)
        empty = np.bincount(slot, minlength=len(own)) == 0
        salt = mix(lower.astype(np.uint64))
        # Parts without shingles say little. They are needed only where all agreeing parts may be such.
        bare = np.bincount(own[empty], minlength=len(sizes)) >= parts - k
        take = ~few[own] & (~empty | bare[own])
        sets.append(own[take])
        found.append(mix(content[take] + salt[own[take]]))
        for gap in range(1, PAIRED + 2):
            one = np.flatnonzero(few[own] & (part + gap < parts[own]))
            sets.append(own[one])
            found.append(mix(mix(content[one]) + content[one + gap] + salt[own[one]]))
    return np.concatenate(sets), np.concatenate(found)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc``, the number of its shingles and the fingerprint of their set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            marks, first = shingles(texts, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("doc"), pa.array(np.diff(first)),
                 pa.array(set_prints(marks, first).view(np.int64))], ["id", "doc", "n", "set"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, doc long, n long, set long")


def _sharing(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Sets that share a signature with another: ``signature``, ``set`` and the smallest, ``lead``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)              # sets of this task: copies sign once
        for _, texts in text_batches(batches, "text"):
            marks, first = shingles(texts, size)
            prints = set_prints(marks, first)
            fresh = np.zeros(len(texts), dtype=bool)
            fresh[np.unique(prints, return_index=True)[1]] = True
            fresh &= ~np.isin(prints, seen)
            seen = np.concatenate([seen, prints[fresh]])
            sizes = np.diff(first)
            sets, found = signatures(marks[np.repeat(fresh, sizes)],
                                     np.concatenate(([0], np.cumsum(sizes[fresh]))), percent)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)),
                                              pa.array(prints[fresh][sets].view(np.int64))],
                                             ["signature", "set"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = lead = last = None                        # of the signature read last
        for batch in batches:
            signature, own = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(own):
                continue
            new = np.append(signature[0] != held, signature[1:] != signature[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(own)), -1))
            leads = np.where(at < 0, lead if lead is not None else 0, own[at])
            before = np.append(own[0] if last is None else last, own[:-1])
            take = (own != leads) & (new | (own != before))
            held, lead, last = signature[-1], leads[-1], own[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[take]) for x in (signature, own, leads)], ["signature", "set", "lead"])

    return docs.select("text").mapInArrow(sign, "signature long, set long").repartition("signature") \
        .sortWithinPartitions("signature", "set").mapInArrow(share, "signature long, set long, lead long")


def spanning_links(texts: list[bytes], size: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts that similar ones connect.

    From each text reached, those not reached yet are found by counting the
    shingles they share with it, all at once. A text is left out when too few
    of its shingles are in any other. The index by shingle is cut down to the
    texts still waiting whenever half of them have been reached.
    """
    parts, at, held = [], 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= 1 << 20 or i + 1 == len(texts):
            parts.append(shingles(texts[at:i + 1], size))
            at, held = i + 1, 0
    sizes = np.concatenate([np.diff(first) for _, first in parts])
    begin = np.concatenate(([0], np.cumsum(sizes)))
    _, mark, times = np.unique(np.concatenate([marks for marks, _ in parts]),
                               return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(texts)), sizes)
    elsewhere = np.bincount(owner[times[mark] > 1], minlength=len(texts))
    waiting = (sizes > 0) & (100 * elsewhere >= percent * sizes)
    order = np.argsort(mark, kind="stable")
    holder, held_mark = owner[order], mark[order]                    # texts by shingle
    indexed, links, reached = 2 * len(texts), [], []
    while left := np.count_nonzero(waiting):
        if 2 * left <= indexed:
            keep = waiting[holder]
            holder, held_mark, indexed = holder[keep], held_mark[keep], left
            opens = np.concatenate(([0], np.cumsum(np.bincount(held_mark, minlength=len(times)))))
        if not reached:
            reached = [int(waiting.argmax())]
            waiting[reached] = False
        one = reached.pop()
        own = mark[begin[one]:begin[one + 1]]
        count = opens[own + 1] - opens[own]
        holders = holder[np.repeat(opens[own] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        both = np.bincount(holders, minlength=len(texts))
        near = np.flatnonzero(waiting & (both > 0)
                              & (100 * both >= percent * (sizes + sizes[one] - both)))
        waiting[near] = False
        links += [(one, int(x)) for x in near]
        reached += near.tolist()
    return links


def _searched(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar sets of each ``cluster``; ``members`` has ``cluster``, ``set`` and ``bytes``."""
    shards = (members.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for _, group in rows.groupby("cluster"):
            sets = group["set"].to_numpy()
            links = spanning_links([t.encode() for t in group["text"]], size, percent)
            if links:
                found.append(pd.DataFrame(sets[np.array(links)], columns=["a", "b"]))
        return pd.concat(found)

    return members.select("cluster", "set").join(texts, "set") \
        .groupBy(F.pmod("cluster", F.lit(shards))).applyInPandas(link, "a long, b long")


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _links(shared: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets among those with a common lead."""
    own = shared.select("lead", "set").union(shared.select("lead", F.col("lead").alias("set"))).distinct()
    pairs = stored(own.join(texts.select("set", F.octet_length("text").alias("bytes")), "set"), "candidate-pairs")
    leads = pairs.groupBy("lead").agg(_blocks(F.sum("bytes")).alias("blocks"))
    members = stored(pairs.join(leads, "lead"), "candidate-blocks")
    block = F.pmod(F.xxhash64("set"), "blocks").cast("int")
    clusters = members.where("set != lead").withColumn("block", block) \
        .unionByName(members.where("set = lead").withColumn("block", _every("blocks"))) \
        .select(F.xxhash64("lead", "block").alias("cluster"), "set", "bytes")
    links = stored(_searched(clusters, texts, size, percent), "block-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    return links.union(_links_between_blocks(large, links, texts, size, percent))


def _links_between_blocks(large: DataFrame, links: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between sets of a lead that ``links`` leave apart.

    The sets outside a lead's largest component are compared with all of its sets, in pairs of blocks.
    """
    labels = components(links).withColumnRenamed("node", "set")
    sets = stored(large.join(labels, "set", "left").withColumn("component", F.coalesce("component", "set")), "lead-components")
    parts = sets.groupBy("lead", "component").agg(F.sum("bytes").alias("bytes"))
    mixed = parts.groupBy("lead").agg(F.max_by("component", F.struct("bytes", "component")).alias("largest"),
                                      (F.sum("bytes") - F.max("bytes")).alias("apart")) \
        .where("apart > 0").select("lead", "largest", _blocks(F.col("apart")).alias("deep"))
    rows = stored(sets.join(mixed, "lead"), "leads-apart")
    block = lambda count: F.pmod(F.xxhash64("set"), count).cast("int")
    apart = rows.where("component != largest").withColumn("i", block("deep")).withColumn("j", _every("blocks"))
    every = rows.withColumn("j", block("blocks")).withColumn("i", _every("deep"))
    clusters = apart.unionByName(every).select(F.xxhash64("lead", "i", "j").alias("cluster"), "set", "bytes").distinct()
    return _searched(clusters, texts, size, percent)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with a link.

    Each pass merges nodes into their smallest neighbour and keeps only links
    between what is left, until there are none.
    """
    both = links.union(links.select("b", "a"))
    labels = stored(both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), "labels")
    links = stored(links.where("a != b").distinct(), "links")
    while links.head(1):
        up = stored(links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("up"))
                    .where("up < a").withColumnRenamed("a", "node"), "merges")
        over = lambda frame, name: frame.join(up.withColumnRenamed("node", name), name, "left") \
            .withColumn(name, F.coalesce("up", name)).drop("up")
        labels = stored(over(labels, "component").select("node", "component"), "labels")
        links = stored(over(over(links, "a"), "b").where("a != b").select("a", "b").distinct(), "links")
    return labels


def _row(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """``id``, ``doc``, the number of shingles ``n`` and the ``component`` of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), _row(id_col, text_col).alias("doc"), text.alias("text"))
    sets = stored(_sets(keyed, size), "shingle-sets")
    shared = stored(_sharing(keyed, size, percent), "shared-signatures")
    wanted = stored(shared.select("set").union(shared.select("lead")).distinct(), "candidate-sets")
    one = sets.groupBy("set").agg(F.min("doc").alias("doc")).join(wanted, "set")
    texts = stored(keyed.select("doc", "text").join(one, "doc").dropDuplicates(["set"])
                   .select("set", "text"), "candidate-texts")
    labels = components(stored(_links(shared, texts, size, percent), "set-links"))
    return stored(sets.join(labels.withColumnRenamed("node", "set"), "set", "left")
                  .select("id", "doc", "n", F.coalesce("component", "set").alias("component")), "set-components")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row.

    Documents are linked when the Jaccard similarity of their ``size``-word
    shingles is at least ``percent`` in a hundred; a component is named by its
    smallest id. Null texts and texts without words are linked with nothing.
    Repeated rows are copies of each other.
    """
    grouped = _grouped(docs, id_col, text_col, size, percent)
    smallest = stored(grouped.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest")), "names")
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the one with the smallest id.

    Texts without words are linked with nothing and all stay.
    """
    groups = _grouped(docs, id_col, text_col, size, percent).where("n > 0")
    first = groups.groupBy("component").agg(F.min(F.struct("id", "doc"))["doc"].alias("_doc"))
    blank = ~F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = docs.where(~blank).withColumn("_doc", _row(id_col, text_col)).join(first.select("_doc"), "_doc")
    return kept.dropDuplicates(["_doc"]).select(docs.columns).unionByName(docs.where(blank))
