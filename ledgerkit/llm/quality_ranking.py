"""A quality score for documents, learned from preferences between pairs of them.

Bradley-Terry model: the chance that one text is preferred to another is the
logistic function of the difference of their scores, and a score is linear in
the text's features. Every good labelled text is preferred to every bad one.
The threshold is a quantile of the labelled texts' scores.

The pairs are never written out. How a pair pulls at the weights depends on two
scores only, so the texts are summed up by score, in bins that are narrow
against the logistic curve, and the bins are compared in place of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.llm.flat import text_batches, words_of
from ledgerkit.llm.store import stored

THRESHOLD = 0.7
# Kinds of characters whose neighbourhoods describe a text's style.
GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r",
          ".,;:", "!?", "|", "#*$%&", "<>{}[]()/\\=_", "'\"-")
KIND = np.full(256, len(GROUPS), dtype=np.int64)         # all other bytes: letters beyond ASCII
for _i, _group in enumerate(GROUPS):
    KIND[list(_group.encode())] = _i
KINDS = len(GROUPS) + 1
WIDTH = KINDS ** 2 + 3                                   # number of features
FINE, FAR = 16, 64                                       # bins per unit of score; scores beyond FAR share a bin


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text, from all of it: pairs of neighbouring kinds of characters, and repetition."""
    w, count = words_of(texts), len(texts)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=count)
    kind = KIND[w.raw]
    owner = np.repeat(np.arange(count), sizes + 1)       # each text with the space after it
    pair = kind[1:] * KINDS + np.where(np.append(True, owner[1:] != owner[:-1]), 3, kind[:-1])
    pairs = np.bincount(owner * KINDS ** 2 + pair, minlength=count * KINDS ** 2)
    pairs = np.sqrt(pairs.reshape(count, -1) / (sizes + 1)[:, None])
    word, doc, n = w.hashes(), w.doc, np.maximum(np.diff(w.first), 1)
    same = np.zeros(len(word), dtype=bool)
    same[1:] = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
    repeats = np.sqrt(np.bincount(doc[same], minlength=count) / n)
    length = np.bincount(doc, w.end - w.start, minlength=count) / n
    return np.column_stack([pairs, repeats, np.log1p(length), np.log1p(np.diff(w.first))])


@dataclass
class Ranker:
    """Linear scores; ``cut`` is the score at the threshold."""

    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, and 0.7 at the cut."""
        z = x @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _bins(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A number for the score and the label; it is odd for good texts."""
    return 2 * np.floor(np.clip(x @ weights, -FAR, FAR) * FINE).astype(np.int64) + good


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, WIDTH)
            yield x.astype(float), batch.column("good").to_numpy(zero_copy_only=False).astype(bool)


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
            size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys, and for each the sum of the vectors of ``size`` that ``part`` gives it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, good in _arrays(batches):
            keys, sums = part(x, good)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(list(sums), pa.list_(pa.float64()))],
                                             ["key", "v"])

    found = rows.mapInArrow(run, "key long, v array<double>").groupBy("key").agg(
        *[F.sum(F.get("v", F.lit(i))).alias(f"v{i}") for i in range(size)]).toArrow()
    table = np.column_stack([c.to_numpy() for c in found.columns]) if found.num_rows else np.zeros((0, size + 1))
    table = table[np.argsort(table[:, 0])]
    return table[:, 0].astype(np.int64), table[:, 1:]


def fit_pairs(rows: DataFrame, penalty: float = 6e-5, steps: int = 25) -> Ranker:
    """Newton steps on the mean logistic loss of all pairs of a good and a bad text.

    ``rows`` has features ``x`` and labels ``good``; each step reads it twice. The
    cut is the quantile of the scores at the share of bad texts. With one
    label only there is nothing to prefer: all scores are then equal, and the
    cut keeps or rejects all.
    """
    weights = np.zeros(WIDTH)
    for _ in range(steps):
        def by_score(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            key = _bins(x, good, weights)
            order = np.argsort(key, kind="stable")
            keys, first = np.unique(key[order], return_index=True)
            return keys, np.add.reduceat(np.column_stack([np.ones(len(x)), x])[order], first)

        keys, sums = _summed(rows, by_score, WIDTH + 1)
        odd = keys % 2 == 1
        if odd.all() or not odd.any():
            return Ranker(weights, -1.0 if odd.any() or not len(keys) else 1.0)
        (n, best), (m, worst) = [(s[:, 0], s[:, 1:]) for s in (sums[odd], sums[~odd])]
        ahead = (best @ weights / n)[:, None] - worst @ weights / m
        wrong = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))         # chance of the wrong preference
        spread, pairs = wrong * (1 - wrong), n.sum() * m.sum()
        pull = np.zeros(len(keys))
        pull[odd], pull[~odd] = spread @ m / pairs, n @ spread / pairs

        def moments(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weight = pull[np.searchsorted(keys, _bins(x, good, weights)).clip(max=len(keys) - 1)]
            return np.arange(WIDTH), (x * weight[:, None]).T @ x

        mixed = best.T @ spread @ worst / pairs
        hess = _summed(rows, moments, WIDTH)[1] - mixed - mixed.T + penalty * np.eye(WIDTH)
        slope = (wrong @ m @ best - n @ wrong @ worst) / pairs - penalty * weights
        step = np.linalg.solve(hess, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-2:
            break

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, _ in _arrays(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x @ weights)], ["z"])

    bad, count = float(m.sum()), float(m.sum() + n.sum())
    below, above = rows.mapInArrow(scores, "z double").agg(
        F.percentile_approx("z", [(bad - 0.5) / count, (bad + 0.5) / count], 100_000)).first()[0]
    cut = below + (above - below) * (1 - bad / count)               # the last bad text's place and the next one
    return Ranker(weights, float(cut))


def _described(rows: DataFrame) -> DataFrame:
    """``rows`` with features ``x`` in place of ``text``."""
    others = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            x = pa.array(list(features(texts).astype(np.float32)), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([x, *map(batch.column, others)], ["x", *others])

    kept = [T.StructField("x", T.ArrayType(T.FloatType())), *[rows.schema[c] for c in others]]
    return rows.mapInArrow(run, T.StructType(kept))


def _good(label_col: str) -> Column:
    return (F.col(label_col).cast("int") == 1).alias("good")


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> Ranker:
    """Fit on all labelled texts, copies one by one.

    Rows without a label are left out. An empty table gives a ranker that keeps all.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), _good(label_col))
    return fit_pairs(stored(_described(rows), "labelled-features"))


def fit_with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "label") -> Ranker:
    """``fit`` on the documents that have a row in ``labels``, which is a table of its own.

    Labels meet the features of their documents, so that no text is sent between executors.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), _good(label_col))
    rows = _described(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).join(known, "id")
    return fit_pairs(stored(rows.select("x", "good"), "labelled-features"))


def score(docs: DataFrame, ranker: Ranker, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from the whole text; nulls score as empty texts.

    A column ``score`` that is there already is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        raw = [(t or "").encode() for t in texts]
        out, at, held = [], 0, 0
        for i, t in enumerate(raw):                      # about a megabyte of text at a time
            held += len(t)
            if held >= 1 << 20 or i + 1 == len(raw):
                out.append(ranker.score(features(raw[at:i + 1])))
                at, held = i + 1, 0
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("score", scored(text_col))
