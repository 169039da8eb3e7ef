"""Spelling variants: rare words one edit away from a much more frequent one.

The words are joined by asymmetric chunks. Of two near words, the shorter one
is cut into two disjoint chunks, its halves. One edit leaves a chunk whole, and
the longer word then has it as a gram, shifted by one place at most; the two
lengths tell the shift, so a word gives only the grams that a chunk can meet.
Half a word is a weak key: thousands of words begin alike. So the half that
holds the edit is cut in the same way, and the key is one half with one quarter.

Word lists take little room as files and ten times as much or more in memory,
above all with their keys. So joins of them are merge joins: a broadcast,
chosen by the size of the files, would fill the memory of the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.flat import text_batches
from ledgerkit.llm.store import stored

LETTERS = "A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, text_col: str = "text", length: int = 5, times: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of ``length`` letters that occur ``times`` or more."""
    run = re.compile(f"[{LETTERS}]{{{length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches, text_col, 1 << 23):
            found = Counter()
            for text in texts:
                found.update(run.findall(text.lower().decode()))        # bytes.lower changes A-Z only
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def _keys(size: Column) -> Column:
    """A half and a quarter of the word, for each place that an edit can have in the shorter word of ``size`` letters."""
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    rest = lambda left: F.when(left > 0, F.right("word", left)).otherwise("")
    return F.array(*[F.struct(size.cast("int").alias("size"), F.lit(place).alias("place"),
                              F.substring("word", F.lit(1), cuts[place].cast("int")).alias("head"),
                              rest((size - cuts[place + 1]).cast("int")).alias("tail")) for place in range(4)])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words that differ by one letter, both ways."""
    length = F.char_length("word")
    chunks = words.select("word", "n", F.explode(_keys(length)).alias("key"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.explode(F.concat(_keys(length), _keys(length - 1))).alias("key"))
    longer = F.char_length("near") > F.char_length("word")
    pairs = chunks.join(grams.hint("merge"), "key").where((longer | (F.col("word") < F.col("near")))
                                            & (F.levenshtein("word", "near", 1) == 1)).drop("key").distinct()
    ways = [F.struct(*[F.col(c).alias(name) for c, name in zip(order, ["word", "n", "near", "near_n"])])
            for order in (["word", "n", "near", "near_n"], ["near", "near_n", "word", "n"])]
    return pairs.select(F.inline(F.array(*ways)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following the forms ends. Every pass doubles the steps taken."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        moved = not step.where("moved").isEmpty()
        roots = step.select("word", "root")
    return roots


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has distinct words ``word`` and their counts ``n``. Of the words
    that differ from a word by one inserted, deleted or replaced letter
    (``n_near`` of them), ``form`` is the most frequent one, on ties the first
    in code-point order, if it occurs at least ``ratio`` times as often; else
    it is null. ``root`` is the last word that following the forms leads to.
    ``ratio`` is over 1, so the forms never lead back.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    return found.join(_roots(found.where("form IS NOT NULL")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", length: int = 5, times: int = 3) -> DataFrame:
    """``group_variants`` of the words in whole texts.

    A word is a run of Latin letters, with A-Z as lower case, of ``length``
    letters or more and found ``times`` or more. Null and empty texts have none;
    repeated rows count each time. Other columns play no part.
    """
    return group_variants(count_words(docs, text_col, length, times))
