"""Property tests (hypothesis) for the order-dependent pieces."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerkit.operators import orders
from ledgerkit.sources.tables import SCHEMAS
from tests import models

quantities = st.one_of(st.none(), st.integers(min_value=-5, max_value=40))


calls_strategy = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3, 9]), quantities), min_size=1, max_size=60)


@given(calls=calls_strategy,
       stock=st.fixed_dictionaries({1: st.one_of(st.none(), st.integers(0, 120)),
                                    2: st.integers(-5, 30), 3: st.integers(0, 10)}),
       rows_per_chunk=st.sampled_from([2, 5, 1_000_000]))
@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_placement_matches_model(spark, calls, stock, rows_per_chunk):
    rows = [(seq, "place", seq, pid, None, qty, None, None, None)
            for seq, (pid, qty) in enumerate(calls, start=1)]
    products = [(p, f"p{p}", None, None, s, None, None, None, False) for p, s in stock.items()]
    acts = spark.createDataFrame(rows, SCHEMAS["order_actions"])
    prods = spark.createDataFrame(products, SCHEMAS["products"])
    decisions = orders.place_decisions(acts, prods, rows_per_chunk=rows_per_chunk)
    got = {r.seq: (r.status, r.stock_after)
           for r in orders.place_outcomes(decisions, prods).collect()}
    want = models.place([(r[0], r[3], r[5]) for r in rows], stock)
    assert got == want


rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                   st.integers(min_value=0, max_value=500),
                                   st.integers(min_value=-50, max_value=50)),
                         min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1]))


@given(rows=rows_strategy, chunk_rows=st.integers(min_value=1, max_value=40))
@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_chunked_previous_and_running_max(spark, rows, chunk_rows):
    from pyspark.sql import functions as F

    from ledgerkit.operators.scan import plan_chunks, previous_value, running_max_before

    df = spark.createDataFrame(rows, "k string, t long, v long")
    plan = plan_chunks(df, "t", chunk_rows)
    prev = {(r.k, r.t): (r._prev, r._has_prev)
            for r in previous_value(df, ["k"], ["t"], "v", plan.chunk_of(F.col("t"))).collect()}
    high = {(r.k, r.t): r._max_before
            for r in running_max_before(df, ["k"], [F.col("t")], "v",
                                        plan.chunk_of(F.col("t"))).collect()}
    for key in {r[0] for r in rows}:
        seen = sorted((t, v) for k, t, v in rows if k == key)
        for i, (t, v) in enumerate(seen):
            assert prev[(key, t)] == ((seen[i - 1][1], True) if i else (None, False))
            assert high[(key, t)] == (max(x for _, x in seen[:i]) if i else None)
