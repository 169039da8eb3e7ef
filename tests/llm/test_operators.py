"""The training-data operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerkit.llm import (decontamination, near_duplicates, packing, passages, personal_data,
                           phrase_dedup, quality_ranking, quality_rules, sharding, suffix_dedup,
                           url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, spans int, id string"


def corpus(seed: int = 5, count: int = 60) -> list[tuple]:
    """Invented texts with shared passages, copies, repetition, odd rows and columns of clashing names."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "é", "cd,", "Ef", "g"]) + str(rng.randrange(60))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    texts = []
    for _ in range(count):
        parts = [" ".join(word() for _ in range(rng.randrange(1, 50))) for _ in range(2)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join([parts[0], rng.choice(shared + [""]), parts[1]]))
    texts += [None, "", " \n ", "x", "one two", "la " * 400, "a" * 3000, texts[0], texts[0],
              texts[1].replace("1", "7", 1), texts[2] + " end"]
    rows = [(i, t, "n", 3, None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[3], None, None, "x")]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def covered(units: list, repeated: collections.Counter, size: int) -> list[bool]:
    hit = [False] * len(units)
    for k in range(len(units) - size + 1):
        if repeated[tuple(units[k:k + size])] > 1:
            hit[k:k + size] = [True] * size
    return hit


@pytest.mark.parametrize("words", [True, False])
def test_repeated_passages_are_removed(docs, rows, words):
    size = 12 if words else 60
    split = (lambda t: (t or "").encode().split()) if words else (lambda t: [bytes([b]) for b in (t or "").encode()])
    count = collections.Counter(tuple(u[k:k + size]) for _, t, *_ in rows for u in [split(t)]
                                for k in range(len(u) - size + 1))
    want = collections.Counter()
    for i, t, *_ in rows:
        units = split(t)
        hit = covered(units, count, size)
        left = (b" " if words else b"").join(u for u, h in zip(units, hit) if not h)
        want[i, len(units), sum(hit), left] += 1
    drop = phrase_dedup.drop_recurring_phrases if words else suffix_dedup.drop_repeated_bytes
    got = drop(docs, window=size).select("doc_id", "n_units", "n_removed", "kept").collect()
    assert collections.Counter((a, b, c, bytes(d)) for a, b, c, d in got) == want


@pytest.mark.parametrize("drop, window", [(suffix_dedup.drop_repeated_bytes, 60),
                                          (phrase_dedup.drop_recurring_phrases, 12)])
def test_very_many_pieces_of_one_anchor_give_the_same_result(docs, monkeypatch, drop, window):
    take = lambda: sorted(map(tuple, drop(docs, window=window)
                              .select("doc_id", "n_removed", "n_spans").collect()), key=str)
    usual = take()
    monkeypatch.setattr(passages, "CROWDED", 1)
    assert take() == usual


@pytest.mark.parametrize("crowded", [1, 2000])
def test_only_what_the_search_locates_is_removed(docs, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    nothing = lambda pieces, anchors: tuple(np.zeros((3, 0), dtype=np.int64))
    got = passages.drop_repeats(docs, passages.Units(False, 60, gram=16), nothing)
    assert got.where("n_removed > 0").count() == 0


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(1)
    for symbols in (2, 4, 200):
        text = rng.integers(1, symbols + 1, 500).astype(np.uint8)
        order = suffix_dedup.suffix_array(text, 500)
        raw = text.tobytes()
        assert order.tolist() == sorted(range(500), key=lambda i: raw[i:])


def test_long_ties_are_sorted_ten_symbols_at_a_time(monkeypatch):
    """Two texts of 300 equal symbols, and keys with and without room for their places."""
    sorts, sorting = [], suffix_dedup.sorting
    monkeypatch.setattr(suffix_dedup, "sorting", lambda *args: sorts.append(args) or sorting(*args))
    half = np.random.default_rng(2).integers(0, 256, 300).astype(np.uint8)
    text = np.append(half, half)
    order = suffix_dedup.direct_order(text, np.arange(400), 200)
    assert [text[i:i + 200].tobytes() for i in order] == sorted(text[i:i + 200].tobytes() for i in range(400))
    assert len(sorts) <= 2 + 200 / 10
    keys = np.array([7, 3, 7, 0, 3], dtype=np.uint64)
    assert sorting(keys, 3).tolist() == sorting(keys, 64).tolist() == [3, 1, 4, 0, 2]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 300])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = []
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        sets.append(frozenset(tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))) if w else frozenset())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    want = collections.Counter()
    for n, (i, *_) in enumerate(rows):
        ids = [rows[m][0] for m in range(len(rows)) if group[m] == group[n] and rows[m][0] is not None]
        want[i, len(sets[n]), min(ids) if sets[n] and ids else i] += 1
    got = near_duplicates.near_duplicate_groups(docs, size=3, percent=80).collect()
    assert collections.Counter(map(tuple, got)) == want
    kept = near_duplicates.keep_one_of_each(docs, size=3, percent=80)
    words = [r for r in kept.collect() if WORD.search(r.text or "")]
    assert kept.columns == docs.columns
    assert len(words) == len({g for g, s in zip(group, sets) if s})


def test_benchmark_passages(spark, docs, rows):
    piece = " ".join(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", rows[0][1])[3:20])
    items = [(1, piece), (2, "one two"), (3, None), (4, ""), (5, "not there at all"), (1, piece)]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), size=13)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert got[0]["items"] == ["1"] and got[0].n_hit >= 17
    short = next(i for i, t, *_ in rows if t == "one two")
    assert (got[short].n_words, got[short].n_hit, got[short]["items"]) == (2, 2, ["2"])
    assert all(got[i].n_hit == 0 and got[i]["items"] == [] for i, t, *_ in rows if not t)


def test_packing_holds_every_token_once(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), size=64, open_bins=8).toPandas()
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *one["length"].cumsum()[:-1]]
        assert one["length"].sum() <= 64
    for i, text, *_ in rows[:66]:
        if i == 5:
            continue                                     # this row is there twice
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = got[got["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids)
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + n].tobytes())
                                             for a, n in zip(own["start"], own["length"])]


def test_added_tokens_in_a_text_are_one_id():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    # Made up for the test: the token at either end, repeated, inside words and after several spaces.
    texts = [f"a {end} b", end, f"{end}{end}x", f"one  {end}  two\n {end}\n", f"don{end}'t é{end}", f"<{end[:-1]} {end}>", ""]
    got = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken")).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in got] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(got[0]) == 4 * 4


def test_shards_are_near_equal_and_gapless(docs, rows):
    got = sharding.shard_by_bytes(docs, 4).toPandas()
    assert len(got) == len(rows)
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * got["size"].max()
    for _, one in got.groupby("shard"):
        assert sorted(one["slot"]) == list(range(len(one)))


def test_cues_end_with_their_word_and_have_any_usual_case():
    """The values are made up for the test."""
    for text in ("accounts_2024_0131", "Tokenization12345", "secretary 12345"):
        assert personal_data.find(text) == []
    assert [personal_data.mask(f"{cue}=abcd1234efgh5678") for cue in ("apiKey", "ApiKey", "API_KEY")] == \
        ["apiKey=[ACCOUNT]", "ApiKey=[ACCOUNT]", "API_KEY=[ACCOUNT]"]


def test_a_million_digits_take_little_time():
    start = time.perf_counter()
    assert ("ip", 1_000_003, 1_000_010) in personal_data.find("1" * 1_000_000 + ".1 1.2.3.4")
    assert time.perf_counter() - start < 10


def test_personal_data_at_anchors():
    # Invented addresses and numbers.
    text = "a.b@c.example.org@x.org 1.2.3.4.5.6.7.8 999.1.1.1 card 4111-1111 1111 1111 +1 (202) 555-0123 token = 'ab12cd34ef' é@é"
    found = {(kind, text[a:b]) for kind, a, b in personal_data.find(text)}
    assert found == {("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111-1111 1111 1111"), ("phone", "+1 (202) 555-0123"), ("account", "ab12cd34ef")}
    assert personal_data.mask("mail a@b.org now") == "mail [EMAIL] now"
    assert personal_data.mask("nothing here 12") == "nothing here 12"


@pytest.mark.parametrize("length", [8, 64, 65, 93, 200, 5000])
def test_identifiers_of_any_length_are_found_whole(length):
    key = ("k3_Y9-token" * length)[:length - 4] + "2468"  # made up for the test
    text = f"my_token token: {key}, done"
    assert personal_data.find(text) == [("account", 16, 16 + length)]
    assert personal_data.mask(text) == "my_token token: [ACCOUNT], done"


def test_url_filter_finds_listed_urls_only(spark):
    # Invented URLs.
    pages = [(1, "http://www.Bad.org/a/?utm_source=x#top"), (2, "https://bad.org/b"), (3, None), (4, "no scheme"),
             (5, "http://shop.net/es/1"), (6, "http://a.shop.net/es/vip/1"), (2, "https://bad.org/b")]
    rules = [url_filter.Rule("block", "net", "/es/"), url_filter.Rule("allow", "shop.net", "/es/vip/")]
    listed = spark.createDataFrame([("https://bad.org/a",), (None,)], "url string")
    for blocks in (1, 64):                               # one block lets nearly everything through
        got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), listed, rules,
                                    blocks=blocks)
        assert sorted((r.page_id, r.host, r.rule, r.verdict) for r in got.collect()) == [
            (1, "www.bad.org", None, "block"), (2, "bad.org", None, "allow"), (2, "bad.org", None, "allow"),
            (3, "", None, "allow"), (4, "", None, "allow"), (5, "shop.net", "net/es/", "block"),
            (6, "a.shop.net", "shop.net/es/vip/", "allow")]


def test_quality_rules_reject_repetition(spark):
    plain = " ".join(f"w{i}" for i in range(300))
    again = " ".join(f"w{i}" for i in range(100))
    rows = [(1, plain), (2, f"{again} {plain} {again}"), (3, "short"), (4, None), (5, "no " * 500)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert (got[2].longest_repeat, got[2].n_covered_words) == (100, 300)


def test_ranking_separates_held_out_texts(spark):
    rng = random.Random(2)
    make = lambda good: " ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if good else "%%") for _ in range(40))
    rows = [(make(i % 3 > 0), int(i % 3 > 0)) for i in range(300)] + [(None, None), ("", 1)]
    ranker = quality_ranking.fit(spark.createDataFrame(rows, "text string, label int"))
    fresh = [make(i % 2 == 0) for i in range(100)]
    scored = quality_ranking.score(spark.createDataFrame([(t, 9.0) for t in [*fresh, None]], "text string, score double"),
                                   ranker).collect()
    assert np.mean([(r.score >= 0.7) == ("%%" not in r.text) for r in scored[:-1]]) > 0.95
    assert 0 <= scored[-1].score <= 1


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_ranking, "fit_pairs", lambda rows: sizes.append(rows.count()))
    rows = [(i, "the same text", i % 2) for i in range(4000)]
    quality_ranking.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert sizes == [4000]


def test_ranking_minimises_the_loss_of_all_pairs(spark):
    """At the weights found, the slope of the loss over every good and bad text is near nothing."""
    rng = np.random.default_rng(5)
    good = rng.random(400) < 0.6
    x = np.zeros((400, quality_ranking.WIDTH), dtype=np.float32)
    x[:, :4] = rng.normal(size=(400, 4)) + good[:, None] * [1, 0.5, 0, -0.5]
    ranker = quality_ranking.fit_pairs(spark.createDataFrame(
        [(v.tolist(), bool(g)) for v, g in zip(x, good)], "x array<float>, good boolean"))
    diff = (x[good][:, None] - x[~good]).reshape(-1, quality_ranking.WIDTH).astype(float)
    slope = (diff / (1 + np.exp(diff @ ranker.weights))[:, None]).mean(axis=0) - 6e-5 * ranker.weights
    assert np.abs(slope).max() < 1e-3 and np.abs(ranker.weights).max() > 0.5
    assert abs(ranker.cut - np.quantile(x @ ranker.weights, 1 - good.mean())) < 1e-6


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert phrase_dedup.drop_recurring_phrases(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert sharding.shard_by_bytes(none, 4).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
    ranker = quality_ranking.fit(spark.createDataFrame([], "text string, label int"))
    assert quality_ranking.score(none, ranker).count() == 0


def test_work_on_a_large_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    """A hundred times the bytes of a block: texts are sent a few times each, not once for every block."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        words[rng.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(words)))
    sent = []
    search = near_duplicates._searched
    monkeypatch.setattr(near_duplicates, "_searched", lambda members, *rest: sent.append(members.count()) or search(members, *rest))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2000)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}
    in_blocks = sum(sent)
    monkeypatch.setattr(near_duplicates, "BLOCK", 1 << 22)
    sent.clear()
    near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert len(sent) == 1 and in_blocks <= 2 * sent[0]


def test_labels_join_features_and_not_texts(spark, monkeypatch):
    """The texts are made up for the test."""
    monkeypatch.setattr(quality_ranking, "fit_pairs", lambda rows: sorted((r.good, list(r.x)) for r in rows.collect()))
    docs = spark.createDataFrame([(i, "Plain words, in order." if i % 2 else "$$ ## 12 || <>") for i in range(8)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)] + [(6, None), (99, 1)], "doc_id long, label int")
    found = quality_ranking.fit_with_labels(docs, labels)
    assert len(found) == 5 and found == quality_ranking.fit(docs.join(labels, "doc_id"))
