"""Quality rules for documents: simple counts, and repetition found with suffix arrays.

Repetition inside a text is measured on its words. The suffixes of a text are
sorted, the longest common prefixes of neighbours give the maximal repeated
passages, and their spans are united. A text fails when repeated passages
cover too much of it or when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.flat import SPACE, TABLE, range_hashes, text_batches, words_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered_words", "longest_repeat")


def suffix_order(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, and the common prefix of each with the one before.

    ``symbols`` are the words as numbers, ``text`` says which text each belongs
    to. Prefix doubling: suffixes that still tie after k symbols are sorted by
    the rank of what follows, so only repeated passages cost further passes.
    """
    n = len(symbols)
    last = np.searchsorted(text, text, side="right")     # end of each suffix's text
    at = np.arange(n)
    order = np.lexsort((symbols, text))
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (symbols[order][1:] != symbols[order][:-1]) | (text[order][1:] != text[order][:-1])
    place = np.maximum.accumulate(np.where(fresh, at, 0))
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = place
    rank[n] = -1
    ranks, k = [(1, rank.copy())], 1
    while True:
        single = fresh & np.append(fresh[1:], True)
        tied = np.flatnonzero(~single)
        if not len(tied):
            break
        suffix = order[tied]
        follow = suffix + k
        then = np.where(follow < last[suffix], rank[np.minimum(follow, n)], -1)
        again = np.lexsort((then, place[tied]))
        order[tied], then = suffix[again], then[again]
        new = np.ones(len(tied), dtype=bool)
        new[1:] = (then[1:] != then[:-1]) | (place[tied][1:] != place[tied][:-1])
        fresh[tied] = new
        place = np.maximum.accumulate(np.where(fresh, at, 0))
        rank[order] = place
        k *= 2
        ranks.append((k, rank.copy()))
    common = np.zeros(n, dtype=np.int64)
    one, two = order[1:], order[:-1]
    for k, rank in reversed(ranks):
        a, b = one + common[1:], two + common[1:]
        fits = (a + k <= last[one]) & (b + k <= last[two]) & (text[one] == text[two])
        common[1:] += k * (fits & (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]))
    return order, common


def united(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the spans."""
    depth = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def measure(texts: list[bytes], min_repeat: int) -> dict[str, np.ndarray]:
    """The measures of each text; empty texts have zeros."""
    w = words_of(texts)
    n, doc, count = len(w.start), w.doc, len(texts)
    per_text = lambda flags: np.bincount(doc[flags], minlength=count)
    upto = lambda flags: np.concatenate(([0], np.cumsum(flags)))
    ends = w.begin + np.fromiter(map(len, texts), dtype=np.int64, count=count)
    chars, symbols = upto(~SPACE[w.raw] & ((w.raw & 0xC0) != 0x80)), upto(SYMBOLS[w.raw])
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    word = w.hashes()
    thrice = np.zeros(n, dtype=bool)
    if n >= 3:
        at = np.flatnonzero(doc[2:] == doc[:-2])
        grams = range_hashes(word, at, at + 3) ^ TABLE[0] * doc[at].astype(np.uint64)
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        again = at[times[which] > 1]
        thrice = united(again, np.full(len(again), 3), n)
    order, common = suffix_order(word, doc) if n else (doc, doc)
    reach = np.zeros(n, dtype=np.int64)                  # longest passage from here seen elsewhere
    reach[order] = np.maximum(common, np.append(common[1:], 0)) if n else common
    reach[reach < min_repeat] = 0
    longest = np.zeros(count, dtype=np.int64)
    np.maximum.at(longest, doc[reach > 0], reach[reach > 0])
    return {
        "n_words": np.diff(w.first), "word_chars": chars[ends] - chars[w.begin],
        "n_symbols": symbols[ends] - symbols[w.begin],
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": per_text(thrice), "n_covered_words": per_text(united(np.arange(n), reach, n)),
        "longest_repeat": longest,
    }


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_repeat: int = 10) -> DataFrame:
    """One row of measures per document: ``id_col`` and the columns named in ``MEASURES``.

    Repeated passages count from ``min_repeat`` words. Null and empty texts
    have zeros; repeated rows and null ids stay as they are.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            found = measure(texts, min_repeat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                ["id", *MEASURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
          max_repeat_words: float = 0.5, min_repeat: int = 10, max_covered: float = 0.3,
          max_longest: int = 200) -> DataFrame:
    """Measures of each document and two verdicts.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_words`` of them in three-word windows that occur again.
    ``kept``: not failed so, repeated passages cover at most ``max_covered`` of
    the words, and none is longer than ``max_longest`` words.
    """
    found = measure_documents(docs, id_col, text_col, min_repeat)
    n = F.col("n_words")
    failed = (n < min_words) | (F.col("n_repeat_words") > F.lit(max_repeat_words) * n)
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_covered_words") <= F.lit(max_covered) * n)
        & (F.col("longest_repeat") <= max_longest))
