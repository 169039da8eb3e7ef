"""Hard negatives, spelling variants and MinHash groups against brute force, on rows that the tests make up."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import hard_negatives, minhash_dedup, spelling_variants

VECTORS = "vec_id long, label int, embedding array<float>, rank string, score int"


def nearest(vectors, anchors, k_near, k_hard):
    """Every anchor compared with every row."""
    rows = {(i, label, tuple(v)) for i, label, v, *_ in vectors
            if None not in (i, label, v) and None not in v and np.isfinite(v).all()}
    whole = lambda v: [int(np.floor(256 * float(np.float32(x)))) for x in v]
    product = lambda a, b: sum(x * y for x, y in zip(whole(a), whole(b)))
    found = set()
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        ranked = sorted((-product(vector, v), i, other == label) for i, other, v in rows if i != anchor)
        for near, positive, _ in [r for r in ranked if r[2]][:k_near]:
            hard = [r for r in ranked if not r[2] and 80 * -near <= 100 * -r[0] <= 100 * -near][:k_hard]
            found |= {(anchor, positive, n, i, -near, -score) for n, (score, i, _) in enumerate(hard, 1)}
    return found


def test_hard_negatives_equal_comparing_all(spark, monkeypatch):
    """Small leaves and pages, many equal vectors, ties, odd rows and columns of clashing names."""
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=6) * rng.choice([0, 0.2])).tolist(), "x", 1)
            for i in range(300)]
    rows += [(300, None, [1.0] * 6, None, None), (301, 1, None, None, None), (302, 1, [float("nan")] * 6, None, None),
             (303, 1, [None, 1.0], None, None), (304, 1, [float("inf")] * 6, None, None), (305, 2, [0.5, 1.0], None, None),
             (306, 2, [], None, None), (None, 2, [1.0] * 6, None, None), rows[0], rows[7]]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0)
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.select(*names).collect()]
    assert len(set(found)) == len(found)
    assert set(found) == nearest(rows, set(range(0, 400, 10)), 5, 5) and found
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).isEmpty()


def test_spelling_variants_equal_trying_all_edits(spark):
    rng = random.Random(2)
    letters = "abÀé"
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(5, 9))): rng.randrange(3, 60) for _ in range(900)}
    words |= {"x" * 300: 9, "x" * 299: 4, "x" * 298: 3}
    texts = [(i, " ".join([w.upper() if w.isascii() else w] * n) + " ab1cd, ÷", "n") for i, (w, n) in enumerate(words.items())]
    docs = spark.createDataFrame([*texts, (-1, None, None), (-2, "", "word")], "doc_id long, text string, word string")
    got = {r.word: r for r in spelling_variants.spelling_variants(docs).collect()}
    assert {w: r.n for w, r in got.items()} == words
    form = {}
    for word, n in words.items():
        cut = {word[:i] + word[i + 1:] for i in range(len(word))}
        more = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in letters + "x" for k in (0, 1)}
        near = sorted((-words[w], w) for w in (cut | more) - {word} if w in words)
        best = near[0] if near and -near[0][0] >= 2 * n else (None, None)
        assert (got[word].n_near, got[word].form) == (len(near), best[1])
        assert got[word].form_n == (None if best[0] is None else -best[0])
        form[word] = best[1]
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root
    assert spelling_variants.spelling_variants(docs.limit(0)).isEmpty()


def components_of_all_pairs(rows, size, percent):
    sets = []
    for i, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append((i, {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()))
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                root = [root[a] if r == root[b] else r for r in root]
    return {(i, len(s), min(j for (j, _), r in zip(sets, root) if r == root[k])) for k, (i, s) in enumerate(sets)}


def test_joins_of_words_are_not_broadcast(spark):
    """A list of words is small as a file, but its keys fill the driver's memory."""
    words = spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long").coalesce(1)
    plan = spelling_variants.group_variants(words)._jdf.queryExecution().executedPlan().toString()
    near = spelling_variants.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "SortMergeJoin" in near
    assert "Broadcast" not in plan + near


@pytest.mark.parametrize("block", [1 << 21, 3000])
def test_minhash_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    """A large group of near copies around the threshold, copies, odd rows and columns of clashing names."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, texts = words(120), []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(120)] = rng.choice(["New", "other"]) + str(rng.randrange(99))
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng.randrange(1, 90))) for _ in range(60)]
    texts += [None, "", "  \n", "One", "one", "two words", texts[0], texts[0].upper(), "long " * 30_000]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set string, n int").repartition(4)
    got = minhash_dedup.near_duplicate_groups(docs, size=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == components_of_all_pairs(rows, 3, 85)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_minhash_groups_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_dedup.near_duplicate_groups(docs).isEmpty()


def test_few_similar_pairs_are_dropped_by_their_signatures():
    """At the threshold itself, all but very few pairs must survive every batch."""
    rng = np.random.default_rng(1)
    least = minhash_dedup.fewest_matches(85)
    a = rng.integers(0, 256, (20_000, minhash_dedup.HASHES), dtype=np.uint8)
    same = lambda share: np.where(rng.random(a.shape) < share, a, a + np.uint8(1))
    every = np.arange(len(a))
    assert len(minhash_dedup.likely(a, same(0.85), every, every, least)[0]) >= len(a) - 1
    assert len(minhash_dedup.likely(a, same(0.6), every, every, least)[0]) == 0
    assert collections.Counter(np.diff(least) > 0) == {True: len(least) - 1}
