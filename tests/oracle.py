"""Compare a Spark frame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, base_dir: str, show: int = 5) -> int:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, base_dir)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a, b = multiset(srows), multiset(drows)
    if a != b:
        only_s = list((a - b).elements())[:show]
        only_d = list((b - a).elements())[:show]
        raise AssertionError(f"rows differ: spark {len(srows)} duckdb {len(drows)}\n"
                             f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(srows)
