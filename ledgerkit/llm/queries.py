"""Reports of the training-data operators over a folder of tables.

Each function takes ``(spark, base_dir)``; the folder holds ``documents``,
``benchmark``, ``labels`` and ``pages`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import (decontamination, minhash_dedup, near_duplicates, packing, personal_data, phrase_dedup,
                           quality_ranking, quality_rules, sharding, suffix_dedup)
from ledgerkit.sources.tables import table_path

RANKS = "byte_bpe_50k.tiktoken"
BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def recurring_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the words of 35-word passages that occur more than once."""
    kept = phrase_dedup.drop_recurring_phrases(table(spark, base_dir, "documents"))
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the bytes of 200-byte strings that occur more than once."""
    kept = suffix_dedup.drop_repeated_bytes(table(spark, base_dir, "documents"))
    return kept.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels.

    Documents whose id's checksum leaves 2 when divided by 4 are held out:
    their labels are never used.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    ranker = quality_ranking.fit_with_labels(docs.where(~held_out), labels.where(~held_out))
    return quality_ranking.score(docs, ranker).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_ranking.THRESHOLD).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontamination.find_passages(
        table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest(F.array_join("items", ",")).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2,048 ids."""
    return packing.pack(table(spark, base_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 16 shards of near equal bytes."""
    return sharding.shard_by_bytes(table(spark, base_dir, "documents"), 16).select(
        "*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_by_shingles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, base_dir, "documents"), size=4, percent=85)


def near_duplicates_by_minhash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles, and which document of each is kept."""
    return minhash_dedup.near_duplicate_groups(table(spark, base_dir, "documents"), size=3, percent=85)


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    kinds = F.transform("found", lambda s: s["kind"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    docs = table(spark, base_dir, "documents").select("doc_id", personal_data.spans_in(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, BASE_KINDS),
                       _digest(listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS)))).alias("base_sha256"),
                       listed("found").alias("spans"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, base_dir, "documents"))
