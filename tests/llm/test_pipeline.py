"""Each stage of the corpus pipeline on small made-up tables with odd rows and columns of clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, score double, n_words string, items string, _doc long, _key long"
GOOD, BAD = range(0, 120), range(120, 180)
PASSAGE = " ".join(f"q{i}" for i in range(20))


def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = lambda: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    out = {i: " ".join(words()) for i in GOOD}
    out |= {i: " ".join(w + "%%" for w in words()) for i in BAD}
    out |= {200: out[7], 201: out[8] + " end", 202: " ".join(words()) + " " + PASSAGE, 203: None, 204: "", 205: " \n",
            206: "write to some.one@example.org now"}
    return out


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, len(t or ""), -1.0, "own", None, i, 5) for i, t in texts().items()]
    spark.createDataFrame([*rows, rows[9]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in GOOD)) for i in [*GOOD[::2], *BAD[::2]]], "doc_id long, quality int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", PASSAGE), ("b", None)], "item_id string, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids_after(spark, base_dir, stage) -> list[int]:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    got = stage(spark, docs, base_dir)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {(r.score, r.n_words, r["items"], r["_key"]) for r in rows} == {(-1.0, "own", None, 5)}
    assert all(r["_doc"] == r.doc_id for r in rows)
    return sorted(r.doc_id for r in rows)


def test_bad_texts_go(spark, base_dir):
    left = ids_after(spark, base_dir, corpus_pipeline.keep_good_texts)
    assert not set(left) & set(BAD)
    assert len(set(left) & set(GOOD)) > 0.95 * len(GOOD)


def test_one_of_each_group_stays(spark, base_dir):
    left = ids_after(spark, base_dir, corpus_pipeline.drop_near_duplicates)
    assert left == sorted(set(texts()) - {200, 201})


def test_benchmark_texts_go(spark, base_dir):
    left = ids_after(spark, base_dir, corpus_pipeline.drop_benchmark_texts)
    assert left == sorted([*(set(texts()) - {202}), 9])


def test_personal_data_is_masked_and_counted(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, base_dir).collect()}
    assert got[206].text == "write to [EMAIL] now" and got[206].n_chars == len(got[206].text)
    assert got[203].text is None and got[0].text == texts()[0]


def test_whole_run_packs_what_the_stages_keep(spark, base_dir):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, base_dir).collect()}
    assert not packed & {*BAD, 200, 201, 202}
    assert len(packed & set(GOOD)) > 0.95 * len(GOOD)


def test_empty_tables_run_through(spark, base_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
