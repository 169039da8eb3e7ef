"""Near-duplicate documents by MinHash signatures with sequential Bayesian verification.

A document is the set of its word shingles; equal sets are one from the start.
A signature holds the least value that each of many hash functions takes on
the set: two sets agree in a place with a probability equal to their Jaccard
similarity. Sets that agree in a whole band of places are candidates.

Signatures of candidates are compared batch by batch. After each batch, the
places that agree give the probability that the similarity reaches the
threshold, and a pair for which it has fallen below ``MISS`` is dropped. What
survives is confirmed on the full sets.

A band that many sets share is not expanded into pairs. All its sets are first
compared with one of them, a different one in each band, which connects most.
Only those still apart are then compared with the rest, in pairs of blocks of
bounded size. A task gives the links that connect its sets, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.flat import mix, text_batches
from ledgerkit.llm.near_duplicates import components, set_prints, shingles
from ledgerkit.llm.store import stored

HASHES = 320        # places of a signature, one byte each
BAND = 8            # places of a band: a band is a signature's bytes read as whole numbers
BATCH = 32          # places compared at once
MISS = 1e-6         # a pair is dropped when it is similar with a smaller probability
BLOCK = 1 << 21     # bytes of texts and signatures of a band that are compared at once

_seeds = np.random.default_rng(20240611)
FLIP, ODD = (_seeds.integers(1, 1 << 32, HASHES, dtype=np.uint32) for _ in range(2))
ODD |= np.uint32(1)


def signatures(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``HASHES`` bytes for each set that is not empty."""
    values = mix(marks).astype(np.uint32)
    out = np.empty((HASHES, len(first) - 1), dtype=np.uint32)
    for least, flip, odd in zip(out, FLIP, ODD):
        np.minimum.reduceat((values ^ flip) * odd, first[:-1], out=least)
    return np.ascontiguousarray(((out.T * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8))


def fewest_matches(percent: int, miss: float = MISS) -> list[int]:
    """After each batch, how many places must agree for a pair to stay.

    With all similarities equally likely at first, ``m`` matches in ``n``
    places leave a beta distribution, whose part above the threshold is the
    chance of ``m`` or fewer successes in ``n + 1`` draws.
    """
    t, least = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        m, above = 0, (1 - t) ** (n + 1)
        while above < miss:
            m += 1
            above += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return least


def likely(a: np.ndarray, b: np.ndarray, one: np.ndarray, other: np.ndarray,
           least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows ``a[one], b[other]`` survive all batches, and how many places agree."""
    left, same = np.arange(len(one)), np.zeros(len(one), dtype=np.int64)
    for at, fewest in zip(range(0, HASHES, BATCH), least):
        batch = slice(at, at + BATCH)
        same = same + np.count_nonzero(a[one[left], batch] == b[other[left], batch], axis=1)
        keep = same >= fewest
        left, same = left[keep], same[keep]
    return left, same


def _bytes(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, HASHES)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """For every row ``n``, the size of its set, the fingerprint ``set``, and ``signature`` on a task's first of equal sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for batch, texts in text_batches(batches, "text"):
            marks, first = shingles(texts, size)
            prints, sizes = set_prints(marks, first), np.diff(first)
            fresh = np.zeros(len(texts), dtype=bool)
            fresh[np.unique(prints, return_index=True)[1]] = True
            fresh &= (sizes > 0) & ~np.isin(prints, seen)
            seen = np.concatenate([seen, prints[fresh]])
            signed = signatures(marks[np.repeat(fresh, sizes)], np.concatenate(([0], np.cumsum(sizes[fresh]))))
            offsets = np.concatenate(([0], np.cumsum(fresh))) * (HASHES // BAND)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(sizes), pa.array(prints.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed.view(np.int64).ravel()))],
                ["id", "row", "n", "set", "signature"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, row long, n long, set long, "
                                "signature array<long>")


def _surviving(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that may be similar by their signatures, and ``same``, the places that agree."""
    least = fewest_matches(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.arange(batch.num_rows)
            left, same = likely(_bytes(batch.column("sa")), _bytes(batch.column("sb")), every, every, least)
            yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(left)), batch.column("b").take(pa.array(left)),
                                              pa.array(same)], ["a", "b", "same"])

    side = lambda name: signed.select(F.col("set").alias(name), F.col("signature").alias("s" + name))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long, same long")


def apart_links(a: dict[str, np.ndarray], b: dict[str, np.ndarray], band: int, size: int,
                percent: int) -> list[tuple[int, int]]:
    """Links between similar sets of two blocks of a band that connect their components.

    A block has arrays of equal length: ``set``, ``component``, ``signature`` and ``text``. A pair
    that agrees in an earlier band is left to that one.
    """
    least, links = fewest_matches(percent), []
    label_a, label_b = a["component"].copy(), b["component"].copy()
    bands_a, bands_b = (x["signature"].view(np.int64) for x in (a, b))
    marks_of = cache(lambda text: shingles([text.encode()], size)[0])
    for one in range(len(label_a)):
        others = np.flatnonzero(label_b != label_a[one])
        kept, _ = likely(a["signature"], b["signature"], np.full(len(others), one), others, least)
        others = others[kept]
        others = others[(bands_b[others] == bands_a[one]).argmax(axis=1) == band]
        if not len(others):
            continue
        own = marks_of(a["text"][one])
        theirs = [marks_of(text) for text in b["text"][others]]
        sizes = np.fromiter(map(len, theirs), dtype=np.int64, count=len(theirs))
        marks = np.concatenate(theirs)
        at = np.minimum(np.searchsorted(own, marks), len(own) - 1)
        both = np.add.reduceat((own[at] == marks).astype(np.int64), np.cumsum(sizes) - sizes)
        for other in others[100 * both >= percent * (len(own) + sizes - both)]:
            if label_b[other] != label_a[one]:
                links.append((a["set"][one], b["set"][other]))
                gone = label_b[other]
                for label in (label_a, label_b):
                    label[label == gone] = label_a[one]
    return links


def _rest_links(buckets: DataFrame, labels: DataFrame, signed: DataFrame, texts: DataFrame, size: int,
                percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets of a band that are still apart and have not been compared.

    The sets outside a band's largest component are compared with all others.
    """
    weight = F.octet_length("text") + HASHES
    sets = stored(buckets.where("set != pivot").join(labels, "set").join(texts.select("set", weight.alias("bytes")), "set")
                  .select("band", "place", "set", "component", "bytes"), "band-components")
    parts = sets.groupBy("band", "component").agg(F.sum("bytes").alias("bytes"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    mixed = parts.groupBy("band").agg(F.max("bytes").alias("most"), F.max_by("component", "bytes").alias("largest"),
                                      F.sum("bytes").alias("bytes")).where("bytes > most") \
        .select("band", "largest", blocks(F.col("bytes")).alias("wide"), blocks(F.col("bytes") - F.col("most")).alias("deep"))
    rows = stored(sets.join(mixed, "band").join(signed.select("set", "signature"), "set").join(texts, "set"), "bands-apart")
    own = lambda n: F.pmod(F.xxhash64("set"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    fields = ["set", "component", "signature", "text"]
    block = lambda side, name: side.groupBy("band", "place", "i", "j").agg(F.collect_list(F.struct(*fields)).alias(name))
    apart = block(rows.where("component != largest").withColumn("i", own(F.col("deep"))).withColumn("j", every("wide")), "a")
    all_of = block(rows.withColumn("j", own(F.col("wide"))).withColumn("i", every("deep")), "b")

    def arrays(rows: pa.StructArray) -> dict[str, np.ndarray]:
        found = {name: rows.field(name) for name in fields}
        return {name: _bytes(x) if name == "signature" else x.to_numpy(zero_copy_only=False) for name, x in found.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for place, a, b in zip(batch.column("place").to_pylist(), batch.column("a"), batch.column("b"))
                     for link in apart_links(arrays(a.values), arrays(b.values), place, size, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return apart.join(all_of, ["band", "place", "i", "j"]).select("place", "a", "b").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ours in text_batches(iter([batch]), "ta"):
                theirs = [t.encode() for t in part.column("tb").to_pylist()]
                index = {text: i for i, text in enumerate(dict.fromkeys(ours + theirs))}     # each text is cut up once
                marks, first = shingles(list(index), size)
                sets = [marks[s:e] for s, e in zip(first, first[1:])]
                keep = []
                for a, b in zip(ours, theirs):
                    a, b = sets[index[a]], sets[index[b]]
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("set").alias(name), F.col("text").alias("t" + name))
    return pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a") \
        .mapInArrow(run, "a long, b long")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels``, the component of every set, after joining the components of linked sets."""
    if links.isEmpty():
        return labels
    side = lambda name: labels.toDF(name, "c" + name)
    merged = components(links.join(side("a"), "a").join(side("b"), "b")
                        .select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    return stored(labels.join(merged.toDF("component", "onward"), "component", "left")
                  .select("set", F.coalesce("onward", "component").alias("component")), "set-labels")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when the Jaccard similarity of their ``size``-word
    shingles is at least ``percent`` in a hundred. A component is named by its
    smallest id, and that document is ``kept``. A text with fewer words has one
    shingle, all of it. Null texts and texts without words are linked with
    nothing and kept. Repeated rows are copies of each other.

    Every link is confirmed on the full sets. A similar pair can be missed with
    a probability of a few in a million at the threshold (80 or more), less above it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"))
    rows = stored(_sketches(keyed, size), "sketches")
    signed = stored(rows.where(F.size("signature") > 0).groupBy("set").agg(
        F.first("signature").alias("signature"), F.min("row").alias("row")), "signatures")
    bands = signed.select("set", F.posexplode("signature").alias("place", "part")) \
        .select("set", "place", F.xxhash64("place", "part").alias("band"))
    pivots = bands.groupBy("band").agg(F.count("*").alias("n"), F.min(F.col("set").bitwiseXOR(F.col("band"))).alias("least")) \
        .where("n > 1").select("band", F.col("least").bitwiseXOR(F.col("band")).alias("pivot"))
    buckets = stored(bands.join(pivots, "band"), "bands")
    members = signed.select("set", "row").join(buckets.select("set").distinct(), "set")
    texts = stored(keyed.select("row", "text").join(members, "row").dropDuplicates(["set"]).select("set", "text"),
                   "candidate-texts")

    labels = texts.select("set", F.col("set").alias("component"))
    pairs = buckets.where("set != pivot").select(F.col("pivot").alias("a"), F.col("set").alias("b")).distinct()
    pairs = stored(_surviving(pairs, signed, percent), "likely-pairs")
    best = pairs.groupBy("b").agg(F.max_by("a", "same").alias("a"))
    labels = _merged(labels, stored(_confirmed(best, texts, size, percent), "confirmed-links"))
    side = lambda name: labels.toDF(name, "c" + name)
    apart = pairs.join(side("a"), "a").join(side("b"), "b").where("ca != cb")
    labels = _merged(labels, stored(_confirmed(apart, texts, size, percent), "confirmed-links"))
    labels = _merged(labels, stored(_rest_links(buckets, labels, signed, texts, size, percent), "confirmed-links"))

    grouped = stored(rows.join(labels, "set", "left").select(
        "id", "n", F.coalesce("component", "set").alias("component")), "set-components")
    names = grouped.where("n > 0").groupBy("component").agg(F.min("id").alias("smallest"))
    name = F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id"))
    return grouped.join(names, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), name.alias("component_id"),
        F.col("id").eqNullSafe(name).alias("kept"))
