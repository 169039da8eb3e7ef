"""Block or allow URLs by rules and by a list of canonical URLs.

The list is checked in two steps. A blocked Bloom filter of fixed size lets
through every listed URL and few others; only those possible hits are joined
with the list itself, which removes the false ones. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name the referrer and not the page.
TRACKING = "^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
BLOCKS = 1 << 16


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page; null for a null.

    Drops the scheme, ``www.``, default ports, a trailing slash, the fragment
    and tracking parameters, and sorts the other parameters.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"),
                    F.array_join(F.array_sort(kept), "&"))


def _bits(key: Column) -> Column:
    """The four bits of a key in its 64-bit block."""
    h = F.xxhash64(key, F.lit("bits"))
    one = [F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
           for i in range(4)]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2]).bitwiseOR(one[3])


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_filter(keys: DataFrame, column: str, blocks: int = BLOCKS) -> DataFrame:
    """One row with the filter's blocks as an array of ``blocks`` longs.

    The size is fixed, 512 KiB by default. A longer list makes more false hits
    and never a wrong result.
    """
    held = keys.groupBy(_block(F.col(column), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col(column))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    rows = every.join(held, "block", "left").select(
        F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("b"))
    return rows.agg(F.transform(F.array_sort(F.collect_list("b")), lambda b: b["bits"]).alias("filter"))


def by_rules(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    A rule fits its host and all subdomains when the path starts with its own.
    """
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        fit = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"),
                                    F.lit(r.verdict).alias("verdict"))).otherwise(fit)
    return fit


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], id_col: str = "page_id",
               url_col: str = "url", listed_col: str = "url", blocks: int = BLOCKS) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A rule decides where one fits; else a URL whose canonical form is in
    ``listed`` is blocked and any other allowed. Null URLs have an empty host
    and path and are allowed. Repeated rows stay.
    """
    url = F.col(url_col)
    fit = by_rules(F.col("host"), F.col("path"), rules)
    keyed = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"),
                         path_of(url).alias("path"), canonical(url).alias("key")) \
        .withColumn("fit", fit)
    keys = listed.select(canonical(F.col(listed_col)).alias("key")).where("key IS NOT NULL").distinct()
    held = bloom_filter(keys, "key", blocks).scalar().getItem(_block(F.col("key"), blocks))
    bits = _bits(F.col("key"))
    maybe = F.coalesce(F.col("fit").isNull() & (held.bitwiseAND(bits) == bits), F.lit(False))
    marked = keyed.withColumn("maybe", maybe)
    hits = marked.where("maybe").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    rest = marked.where("NOT maybe").withColumn("listed", F.lit(False))
    verdict = F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return hits.unionByName(rest).select(F.col("id").alias(id_col), "host", "path",
                                         F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
