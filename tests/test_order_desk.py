"""The whole log of the order desk against a model that runs one call after another."""

from __future__ import annotations

import collections
import os
import random
from decimal import Decimal

import pyarrow as pa
import pytest

from ledgerkit.operators import admission, order_desk
from ledgerkit.plans import order_jobs
from ledgerkit.sources import snapshots
from ledgerkit.sources.tables import SCHEMAS, read_table
from tests import models
from tests.conftest import data_root

STATE = ["order_id", "product_id", "quantity", "unit_price", "discount", "from_seq", "to_seq", "ended_by"]


def expected(actions, headers, lines, products):
    call = lambda r: (r.seq, r.action, r.order_id, r.product_id, r.unit_price, r.quantity, r.discount)
    return models.order_desk([call(r) for r in actions.collect()], [r.order_id for r in headers.collect()],
                             [tuple(r) for r in lines.collect()],
                             {r.product_id: (r.units_in_stock, r.unit_price) for r in products.collect()})


def check(outcomes, versions, headers, stock, want):
    status, states, left, units = want
    assert {r.seq: (r.action, r.status) for r in outcomes.collect()} == status
    rows = versions.collect()
    assert collections.Counter(tuple(r[c] for c in STATE) for r in rows) == collections.Counter(states)
    lasting = [r.line_id for r in rows if r.to_seq is None]
    assert None not in lasting and len(set(lasting)) == len(lasting)
    assert {r.order_id for r in headers.collect()} == left
    assert {r.product_id: r.units_in_stock for r in stock.collect()} == units


@pytest.mark.parametrize("seed,rows_per_chunk", [(1, None), (2, 40), (3, 7)])
def test_made_up_logs_match_the_model(spark, seed, rows_per_chunk):
    """Few orders and products, so that calls of all kinds meet; stock runs out and updates refill it."""
    rng = random.Random(seed)
    kinds = ["place"] * 8 + ["update"] * 6 + ["delete_line", "lookup", "cancel_order", "Place", None]
    maybe = lambda value, chance=0.1: None if rng.random() < chance else value
    actions = [(seq, rng.choice(kinds), maybe(rng.randrange(12), 0.03), maybe(rng.choice([1, 1, 1, 2, 3, 9]), 0.03),
                maybe(Decimal(rng.randrange(1, 9)), 0.4), maybe(rng.choice([-4, 0, 1, 2, 5, 9, 30, 900])),
                maybe(0.25, 0.5), None, None) for seq in rng.sample(range(5000), 500)]
    lines = [(i, rng.randrange(12), rng.choice([1, 2, 3, 4]), maybe(rng.randrange(9), 0.2), maybe(Decimal(3)), None)
             for i in range(1, 25)]
    headers = [(o, None, None, None, None) for o in range(0, 12, 2)]
    stock = {1: 60, 2: 500, 3: None, 4: 5}
    products = [(p, f"p{p}", None, Decimal(7), s, None, None, None, False) for p, s in stock.items()]
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in (
        (actions, "order_actions"), (headers, "order_headers"), (lines, "order_lines"), (products, "products"))]
    desk = order_desk.settle(*frames, rows_per_chunk=rows_per_chunk)
    check(order_desk.outcomes(frames[0], desk, rows_per_chunk), order_desk.line_versions(desk),
          order_desk.headers_left(desk, frames[1]), order_desk.stock_left(desk, frames[3]), expected(*frames))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_the_model(spark, folder):
    base = os.path.join(data_root(), folder)
    done = order_jobs.run_order_desk(spark, base)
    read = lambda name: snapshots.read_snapshot(spark, done, name)
    names = ["order_actions", "order_headers", "order_lines", "products"]
    check(read("outcomes"), read("line_versions"), read("order_headers"), read("products"),
          expected(*[read_table(spark, base, n) for n in names]))


def test_an_empty_log_changes_nothing(spark, sf0001):
    lines, products = (read_table(spark, sf0001, n) for n in ("order_lines", "products"))
    desk = order_desk.settle(spark.createDataFrame([], SCHEMAS["order_actions"]),
                             spark.createDataFrame([], SCHEMAS["order_headers"]), lines, products)
    assert order_desk.outcomes(spark.createDataFrame([], SCHEMAS["order_actions"]), desk).isEmpty()
    assert order_desk.lines_left(desk).exceptAll(lines).isEmpty()
    assert order_desk.stock_left(desk, products).exceptAll(products).isEmpty()


def test_products_with_few_calls_are_run_in_one_pass(spark, monkeypatch):
    """An update refills the stock that a later call needs; no pass over all calls has to find that out."""
    def passes(*args):
        raise AssertionError("settled in passes")
    monkeypatch.setattr(order_desk, "_settle_busy", passes)
    call = lambda seq, action, order, quantity: (seq, action, order, 1, None, quantity, None, None, None)
    actions = spark.createDataFrame([call(1, "place", 1, 5), call(2, "place", 2, 4), call(3, "update", 1, 1),
                                     call(4, "place", 3, 4)], SCHEMAS["order_actions"])
    products = spark.createDataFrame([(1, "p", None, Decimal(7), 5, None, None, None, False)], SCHEMAS["products"])
    empty = [spark.createDataFrame([], SCHEMAS[name]) for name in ("order_headers", "order_lines")]
    desk = order_desk.settle(actions, *empty, products)
    assert {r.seq: r.accepted for r in desk.decisions.collect()} == {1: True, 2: False, 4: True}
    assert order_desk.stock_left(desk, products).first().units_in_stock == 0


def test_columns_become_lists_of_exact_values():
    """Large numbers next to nulls stay whole numbers."""
    columns = {"stock": [None, 2**62 + 1], "known": [None, True], "kind": ["place", "update"], "none": [None, None]}
    types = [pa.int64(), pa.bool_(), pa.string(), pa.int32()]
    batch = pa.RecordBatch.from_arrays(list(map(pa.array, columns.values(), types)), list(columns))
    assert admission.values_of(batch, list(columns)) == list(columns.values())
