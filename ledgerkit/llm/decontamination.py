"""Find passages of benchmark items in documents by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words. To occur in a
document, a window needs all of its words there, so it is enough to look for
its rarest one: words are ordered by their frequency in the documents, and
only that first word (the prefix for exact containment) is joined. Its
position says where the window would lie; the lengths rule out places beyond
the text, and the words themselves decide. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.store import stored
from ledgerkit.llm.url_filter import LOWER, UPPER

WINDOW = 13
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case. None for a null."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lower, BREAKS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words) and ``items`` that hold it.

    A shorter item is one window; one without words has none.
    """
    w = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")) \
        .where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))
    each = w.select("item", "w", F.explode(starts).alias("at")).select(
        "item", F.slice("w", F.col("at"), F.lit(size)).alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items"))


def prefixes(windows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """``windows`` with the rarest ``word`` of each and its ``place`` there.

    Windows with a word that no document has are left out.
    """
    known = stored(windows.select(F.explode("window").alias("word")).distinct(), "item-words")
    frequency = docs.select(F.explode(words(F.col(text_col))).alias("word")).join(known, "word") \
        .groupBy("word").agg(F.count("*").alias("frequency"))
    rarest = windows.select("window", F.posexplode("window").alias("place", "word")) \
        .join(frequency, "word").groupBy("window") \
        .agg(F.min(F.struct("frequency", "word", "place")).alias("first"), F.count("*").alias("found")) \
        .where(F.col("found") == F.size("window"))
    return windows.join(rarest, "window").select("window", "items", "first.word", "first.place")


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``, for every row.

    ``n_hit`` counts the words inside any occurrence of a window of ``size``
    words of an item, ``items`` lists the ids of the items with such windows,
    as sorted strings. Null and empty texts have no words. Repeated rows and
    null ids get a result each. Columns of the same names are replaced.
    """
    windows = stored(item_windows(items, item_id, item_text, size), "item-windows")
    first = stored(prefixes(windows, docs, text_col), "item-prefixes")
    text = F.col(text_col)
    # The same text under the same id has the same passages.
    key = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text)
    place = docs.select(key.alias("_key"), words(text).alias("w")) \
        .select("_key", F.size("w").alias("n"), F.posexplode("w").alias("at", "word"))
    start = F.col("at") - F.col("place")
    found = place.join(first, "word") \
        .where((start >= 0) & (start + F.size("window") <= F.col("n"))) \
        .groupBy("_key").agg(F.collect_set(F.struct(start.alias("start"), "window", "items")).alias("_maybe"))
    # The words are bound once, so that the text isn't split again for each place to look at.
    look = F.transform(F.array(words(text)), lambda w: F.struct(
        F.size(w).alias("n"),
        F.filter("_maybe", lambda m: F.slice(w, m["start"] + 1, F.size(m["window"])) == m["window"])
        .alias("found")))[0]
    hit = F.flatten(F.transform("_look.found", lambda m: F.sequence(
        m["start"], m["start"] + F.size(m["window"]) - 1)))
    held = F.array_sort(F.array_distinct(F.flatten(F.transform("_look.found", lambda m: m["items"]))))
    none = F.array().cast("array<string>")
    return docs.drop("n_words", "n_hit", "items").withColumn("_key", key).join(found, "_key", "left") \
        .withColumn("_look", look).withColumn("n_words", F.col("_look.n").cast("long")) \
        .withColumn("n_hit", F.when(F.col("_look.found").isNull(), 0)
                    .otherwise(F.size(F.array_distinct(hit))).cast("long")) \
        .withColumn("items", F.coalesce(held, none)).drop("_key", "_maybe", "_look")


def contaminated(share: int = 20) -> Column:
    """Whether passages of items make up at least one in ``share`` words of a document."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
