"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that
the one before it kept. ``base_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``. Documents may have any other columns, of any
name; they pass through unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import decontamination, near_duplicates, packing, personal_data, quality_ranking
from ledgerkit.llm.queries import RANKS, table
from ledgerkit.llm.store import stored


def _kept(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` keeps. Columns but id and text are renamed for it, as it may add some of the same names."""
    names = [c if c in ("doc_id", "text") else f"own_{c}" for c in docs.columns]
    return step(docs.toDF(*names)).select(names).toDF(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score below the threshold of a ranking learned from ``labels``.

    Null texts score as empty ones. Without labels all documents stay.
    """
    labels = table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    ranker = quality_ranking.fit_with_labels(docs, labels)
    return _kept(docs, lambda d: quality_ranking.score(d, ranker).where(F.col("score") >= quality_ranking.THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Repeated rows are copies of each other. Nulls and texts without words all stay.
    """
    return _kept(docs, near_duplicates.keep_one_of_each)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more. Nulls and empty texts stay."""
    items = table(spark, base_dir, "benchmark")
    return _kept(docs, lambda d: decontamination.find_passages(d, items).where(~decontamination.contaminated()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows the text. Nulls stay null."""
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast("long")) \
        .select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 2,048 ids. Nulls are packed as empty texts."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("quality ranking", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
