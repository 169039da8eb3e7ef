"""Hand-worked cases and comparisons with the sequential models in ``tests.models``."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions import dates
from ledgerkit.operators import (admission, allocation, calendar, change_requests, orders, reports,
                                 scd)
from ledgerkit.operators.scan import plan_chunks, prefix_scan, previous_value
from ledgerkit.plans import scd_jobs
from ledgerkit.sources.tables import SCHEMAS
from tests import models

D = dt.date
TS = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def product(pid, stock, reorder=None, price=None):
    return (pid, f"p{pid}", None, price, stock, reorder, None, None, False)


def action(seq, act, order_id, pid, qty, price=None, discount=None, at=None):
    return (seq, act, order_id, pid, price, qty, discount, at or TS(2026, 1, 1), None)


# --- calendar and formats ------------------------------------------------------

CALENDAR_CASES = [
    (D(2020, 1, 4), "Saturday", 7, 4, "4th", 1, 1, "202001"),
    (D(2020, 1, 5), "Sunday", 1, 5, "5th", 2, 1, "202001"),
    (D(2020, 2, 22), "Saturday", 7, 53, "22nd", 8, 1, "202002"),
    (D(2020, 7, 13), "Monday", 2, 195, "13th", 29, 3, "202007"),
    (D(2020, 12, 23), "Wednesday", 4, 358, "23rd", 52, 4, "202012"),
    (D(2021, 1, 1), "Friday", 6, 1, "1st", 1, 1, "202101"),
    (D(2000, 12, 31), "Sunday", 1, 366, "31st", 54, 4, "200012"),
]


def test_calendar_year_of_one_date(spark):
    rows = calendar.calendar_for_date(spark, "2020-07-14").collect()
    assert len(rows) == 366
    assert min(r.date for r in rows) == D(2020, 1, 1)
    assert max(r.date for r in rows) == D(2020, 12, 31)
    assert [c for c in calendar.CALENDAR_COLUMNS] == list(rows[0].asDict())


def test_calendar_worked_days(spark):
    years = spark.createDataFrame([(2000,), (2020,), (2021,), (None,)], "year int")
    got = {r.date: r for r in calendar.calendar_for_years(years).collect()}
    assert len(got) == 366 + 366 + 365
    for day, name, dow, doy, suffix, week, quarter, period in CALENDAR_CASES:
        r = got[day]
        assert (r.day_name, r.day_num_in_week, r.day_num_in_year, r.day_suffix, r.week_of_year,
                r.fiscal_quarter, r.fiscal_year_period) == (name, dow, doy, suffix, week, quarter,
                                                              period)
        assert r.day_name_short == name[:3]


def test_week_rule_against_python(spark):
    years = spark.createDataFrame([(y,) for y in range(1990, 2031)], "year int")
    for r in calendar.calendar_for_years(years).select("date", "week_of_year").collect():
        jan1 = D(r.date.year, 1, 1)
        # Days from 1 January to the first Sunday after it; that Sunday opens week 2.
        to_sunday = (6 - jan1.weekday()) % 7 or 7
        doy = (r.date - jan1).days
        expected = 1 if doy < to_sunday else 2 + (doy - to_sunday) // 7
        assert r.week_of_year == expected, r.date


def test_date_formats(spark):
    df = spark.createDataFrame([(TS(2006, 11, 21, 23, 34, 5, 920000),), (None,)], "ts timestamp_ntz")
    got = df.select(dates.format_mmddyyyy("ts").alias("a"), dates.format_yyyymmdd("ts").alias("b"))
    assert sorted(got.collect(), key=str) == sorted([("11/21/2006", "20061121"), (None, None)], key=str)


def test_sql_functions(spark):
    dates.register_sql_functions(spark)
    row = spark.sql("SELECT format_mmddyyyy(TIMESTAMP_NTZ'2006-11-21 23:34:05.920') AS a, "
                    "format_yyyymmdd(TIMESTAMP_NTZ'2006-11-21 23:34:05.920') AS b").first()
    assert (row.a, row.b) == ("11/21/2006", "20061121")


# --- stock admission ----------------------------------------------------------------

def _placement(spark, calls, products, **kw):
    actions = frame(spark, "order_actions", calls)
    prods = frame(spark, "products", products)
    decisions = orders.place_decisions(actions, prods, **kw)
    return decisions, prods


def test_placement_worked_case(spark):
    calls = [action(1, "place", 10, 1, 6), action(2, "place", 10, 1, 6, Decimal("3.00")),
             action(3, "place", 10, 1, 4, Decimal("3.00")), action(4, "place", 10, 2, 1),
             action(5, "place", 10, 9, 1), action(6, " place", 10, 1, 1)]
    products = [product(1, 10, 4, Decimal("2.50")), product(2, None, 1, Decimal("1.00"))]
    decisions, prods = _placement(spark, calls, products)
    out = {r.seq: r for r in orders.place_outcomes(decisions, prods).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert (out[1].status, out[1].stock_after, out[1].below_reorder) == ("placed", 4, False)
    assert (out[2].status, out[2].stock_after) == ("insufficient_stock", 4)
    assert (out[3].status, out[3].stock_after, out[3].below_reorder) == ("placed", 0, True)
    assert (out[4].status, out[4].stock_after) == ("invalid_product", None)
    assert (out[5].status, out[5].message) == ("invalid_product", "Invalid ProductID.")
    lines = orders.new_lines(decisions, prods, 100).collect()
    assert sorted((r.line_id, r.unit_price) for r in lines) == [(101, Decimal("2.5")),
                                                               (102, Decimal("3.00"))]
    guarded = {r.seq: r for r in orders.guarded_outcomes(decisions).collect()}
    assert [guarded[s].status for s in range(1, 6)] == [
        "placed", "insufficient_stock", "placed", "insufficient_stock", "insufficient_stock"]
    assert guarded[1].return_code is None
    stock = {r.product_id: r.units_in_stock
             for r in admission.stock_after_run(prods, decisions).collect()}
    assert stock == {1: 0, 2: None}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("rows_per_chunk", [3, 50, 1_000_000])
def test_placement_matches_sequential_model(spark, seed, rows_per_chunk):
    rng = random.Random(seed)
    stock = {p: rng.choice([None, 0, 5, 20, 60, 500]) for p in range(1, 12)}
    stock[1] = 400  # a hot product with large stock
    calls = []
    for seq in rng.sample(range(1, 10_000), 400):
        pid = 1 if rng.random() < 0.4 else rng.choice([None, 99, *range(2, 12)])
        qty = rng.choice([None, -3, 0, 1, 2, 5, 7, 13, 30, 50_000])
        calls.append(action(seq, "place", seq, pid, qty))
    products = [product(p, s, 10) for p, s in stock.items()]
    decisions, prods = _placement(spark, calls, products, rows_per_chunk=rows_per_chunk)
    got = {r.seq: (r.status, r.stock_after)
           for r in orders.place_outcomes(decisions, prods).collect()}
    want = models.place([(c[0], c[3], c[5]) for c in calls], stock)
    assert got == want


def test_a_hot_product_with_much_stock_is_decided_by_several_tasks(spark):
    """The second call is too large, so all that follow depend on each other over a wide range of stock."""
    rng = random.Random(5)
    calls = [(1, 1, 10), (2, 1, 60_000)] + [(s, 1, rng.randint(1, 900)) for s in range(3, 900)] + [(900, 1, -50_000)]
    rows = spark.createDataFrame(calls, "seq long, product_id long, quantity int")
    decisions = admission.admit(rows, spark.createDataFrame([(1, 50_000)], "product_id long, units_in_stock int"),
                                rows_per_chunk=100)
    want = models.place(calls, {1: 50_000})
    assert {r.seq: r.stock_after for r in decisions.collect()} == {s: w[1] for s, w in want.items()}
    tail = rows.where("seq > 1").selectExpr(
        "seq", "product_id", "seq div 100 AS _chunk", "true AS _cand", "false AS _forced", "CAST(quantity AS BIGINT) AS _q",
        "50000L AS _stock0", "if(seq = 2, 60010L, 0L) AS _cum")
    groups = admission._true_starts(tail).select("_group").distinct().count()
    assert groups > 2


def test_products_with_few_calls_are_decided_in_one_pass(spark, monkeypatch):
    def scan(*args, **kwargs):
        raise AssertionError("scanned in chunks")
    monkeypatch.setattr(admission, "prefix_scan", scan)
    rows = spark.createDataFrame([(1, 1, 6), (2, 1, 6), (3, 1, 4), (4, 2, 1), (5, None, 1)], "seq long, product_id long, quantity int")
    decided = admission.admit(rows, spark.createDataFrame([(1, 10)], "product_id long, units_in_stock int"))
    assert {r.seq: (r.accepted, r.stock_after) for r in decided.collect()} == {
        1: (True, 4), 2: (False, 4), 3: (True, 0), 4: (False, None), 5: (False, None)}


def test_placement_is_partition_independent(spark):
    rng = random.Random(7)
    calls = [action(s, "place", s, rng.choice([1, 2, 3]), rng.randint(1, 9)) for s in range(1, 300)]
    products = [product(1, 100), product(2, 50), product(3, 10)]
    base, prods = _placement(spark, calls, products)
    reshuffled = frame(spark, "order_actions", calls).repartition(13)
    other = orders.place_decisions(reshuffled, prods, rows_per_chunk=17)
    key = ["seq", "accepted", "stock_after"]
    assert sorted(base.select(*key).collect()) == sorted(other.select(*key).collect())


def test_line_numbers_are_dense_and_ordered(spark):
    rows = spark.createDataFrame([(s, s) for s in [5, 1, 9, 3, 7]], "seq long, v long")
    got = admission.number_new_rows(rows, "seq", 1000, rows_per_chunk=2).collect()
    assert sorted((r.seq, r.line_id) for r in got) == [(1, 1001), (3, 1002), (5, 1003), (7, 1004),
                                                       (9, 1005)]


# --- scans ------------------------------------------------------------------------

def test_prefix_scan_matches_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), s, rng.randint(-5, 9), rng.random() < 0.8)
            for s in rng.sample(range(100_000), 500)]
    df = spark.createDataFrame(rows, "k string, seq long, v long, f boolean")
    got = {(r.k, r.seq): (r._cum, r._peak)
           for r in prefix_scan(df, ["k"], "seq", "v", "f", rows_per_chunk=20).collect()}
    for k in "abc":
        cum, peak = 0, None
        for _, seq, v, f in sorted(r for r in rows if r[0] == k):
            cum += v
            if f:
                peak = cum if peak is None else max(peak, cum)
            assert got[(k, seq)] == (cum, peak)


def test_previous_value_matches_lag(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y"]), t, rng.choice("PQR")) for t in rng.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "k string, t long, s string")
    plan = plan_chunks(df, "t", 25)
    got = {(r.k, r.t): (r._prev, r._has_prev)
           for r in previous_value(df, ["k"], ["t"], "s", plan.chunk_of(F.col("t"))).collect()}
    for k in "xy":
        prev = None
        first = True
        for _, t, s in sorted(r for r in rows if r[0] == k):
            assert got[(k, t)] == (prev, not first)
            prev, first = s, False


def test_chunks_stay_even_beside_outlying_values(spark):
    df = spark.range(10_000).selectExpr("CASE WHEN id < 9995 THEN id ELSE id * 1000000000 END AS t")
    plan = plan_chunks(df, "t", 1_000)
    sizes = df.groupBy(plan.chunk_of(F.col("t"))).count().toPandas()["count"]
    assert len(sizes) == 10 and sizes.max() < 1_100


def test_chunk_limits_hold_for_few_distinct_values(spark):
    df = spark.createDataFrame([(5,)] * 50 + [(7,)] * 3 + [(None,)], "t long")
    plan = plan_chunks(df, "t", 10)
    assert plan.end_of_first() >= 5
    assert plan_chunks(df.where("t = 5"), "t", 10).end_of_first() == 5
    assert plan_chunks(df.limit(0), "t", 10).limits == ()


# --- updates, deletes, lookups, cancellations -----------------------------------------------

def _line(line_id, order_id, pid, qty, price=None, disc=None):
    return (line_id, order_id, pid, qty, price, disc)


def test_update_chain_moves_stock(spark):
    lines = frame(spark, "order_lines", [_line(1, 7, 1, 6, Decimal("2.50")),
                                         _line(2, 8, 1, None), _line(3, 9, 2, 1), _line(4, 9, 2, 2)])
    acts = frame(spark, "order_actions", [
        action(1, "update", 7, 1, 20), action(2, "update", 7, 1, None, Decimal("2.00")),
        action(3, "update", 5, 1, 3), action(4, "update", 8, 1, 3), action(5, "update", 9, 2, 3),
        action(6, "Update", 7, 1, 99)])
    prods = frame(spark, "products", [product(1, 4), product(2, 10)])
    status = {r.seq: r.status for r in orders.update_outcomes(acts, lines).collect()}
    assert status == {1: "updated", 2: "updated", 3: "not_found", 4: "not_found",
                      5: "duplicate_line"}
    after = {r.line_id: (r.quantity, r.unit_price) for r in orders.update_lines(acts, lines).collect()}
    assert after[1] == (20, Decimal("2.00")) and after[2] == (None, None)
    stock = {r.product_id: r.units_in_stock
             for r in orders.update_stock(acts, lines, prods).collect()}
    assert stock == {1: -10, 2: 10}


def test_deletes_lookups_and_cancels(spark):
    lines = frame(spark, "order_lines", [_line(1, 7, 1, 1), _line(2, 7, 1, 2), _line(3, 7, 2, 1),
                                         _line(4, 8, 3, 1)])
    headers = frame(spark, "order_headers", [(7, 1, TS(2026, 1, 1), None, None),
                                             (9, 1, TS(2026, 1, 1), None, None)])
    acts = frame(spark, "order_actions", [
        action(1, "delete_line", 7, 1, None), action(2, "delete_line", 7, 1, None),
        action(3, "delete_line", None, 1, None), action(4, "lookup", 7, None, None),
        action(5, "lookup", 9, None, None), action(6, "lookup", None, None, None),
        action(7, "cancel_order", 7, None, None), action(8, "cancel_order", 8, None, None),
        action(9, "cancel_order", 7, None, None)])
    out = {r.seq: (r.status, r.lines_deleted, r.return_code)
           for r in orders.delete_outcomes(acts, lines).collect()}
    assert out == {1: ("deleted", 2, 0), 2: ("not_found", 0, -1), 3: ("not_found", 0, -1)}
    assert sorted(r.line_id for r in orders.delete_lines(acts, lines).collect()) == [3, 4]
    assert sorted((r.seq, r.line_id) for r in orders.lookup_lines(acts, lines).collect()) == [
        (4, 1), (4, 2), (4, 3)]
    misses = {r.seq: r.message for r in orders.lookup_misses(acts, lines).collect()}
    assert misses == {5: "The OrderID 9 does not exist", 6: None}
    new_headers, new_lines = orders.cascade_cancel(acts, headers, lines)
    assert [r.order_id for r in new_headers.collect()] == [9]
    assert sorted(r.line_id for r in new_lines.collect()) == [4]


def test_action_validation(spark):
    acts = frame(spark, "order_actions", [
        action(1, "place", 1, 1, 1), action(2, "PLACE", 1, 1, 1), action(3, None, 1, 1, 1),
        action(4, "place", 1, 1, None), action(5, "lookup", None, None, None),
        action(6, "cancel_order", 1, None, None), action(7, "update", 1, None, None)])
    valid, bad = orders.validate_actions(acts)
    assert sorted(r.seq for r in valid.collect()) == [1, 6]
    assert {r.seq: r.reason for r in bad.collect()} == {
        2: "unknown_action", 3: "unknown_action", 4: "missing_field", 5: "missing_field",
        7: "missing_field"}


# --- customer dimension ---------------------------------------------------------------------

STAMP = TS(2026, 12, 30, 8)


def _dim(spark):
    rows = [(1, "A", "a", "X"), (2, "B", "b", "Y"), (3, "C", "c", "Z"), (4, "D", "d", "W")]
    return frame(spark, "dim_customer",
                 [(k, n, e, a, None, D(2020, 1, 1), None, True) for k, n, e, a in rows])


def _staging(spark, extra=()):
    rows = [(1, "A", "a", "X2", STAMP), (2, "B2", "b", "Y", STAMP), (3, "C", None, "Z", STAMP),
            (5, "E", "e", "V", STAMP), (5, "E", "e", "V", STAMP), *extra]
    return frame(spark, "staging_customer", rows)


def test_scd_worked_cases(spark):
    dim = _dim(spark)
    # made up for the test: key 6 sends two different rows at the same instant
    conflict = [(6, "F", "f", "U", STAMP), (6, "F", "f", "U2", STAMP)]
    images_all = scd.staging_images(_staging(spark, conflict))
    images = scd.clean_images(images_all)
    assert [r.customer_id for r in images_all.where("conflict").collect()] == [6]
    day = D(2027, 1, 4)
    t0 = {r.customer_id: tuple(r)[1:] for r in scd.scd_type0(dim, images).collect()}
    assert len(t0) == 5 and t0[1] == ("A", "a", "X")
    t1 = {r.customer_id: tuple(r)[1:] for r in scd.scd_type1(dim, images).collect()}
    assert t1[1] == ("A", "a", "X2") and t1[2] == ("B2", "b", "Y") and t1[3] == ("C", None, "Z")
    t2 = scd.scd_type2(dim, images, day).collect()
    assert len(t2) == 7
    assert sum(1 for r in t2 if r.customer_id == 3) == 1
    t3 = {r.customer_id: r for r in scd.scd_type3(dim, images).collect()}
    assert (t3[1].address, t3[1].previous_address) == ("X2", "X") and t3[2].name == "B"
    t4, hist = scd.scd_type4(dim, images, TS(2027, 1, 4))
    assert len(t4.collect()) == 5
    assert sorted(r.customer_id for r in hist.collect()) == [1, 2]
    t6 = scd.scd_type6(dim, images, day).collect()
    assert len(t6) == 7
    new1 = [r for r in t6 if r.customer_id == 1 and r.is_current]
    assert [(r.address, r.previous_address) for r in new1] == [("X2", "X")]
    new2 = [r for r in t6 if r.customer_id == 2 and r.is_current]
    assert [(r.name, r.previous_address) for r in new2] == [("B2", "Y")]


@pytest.mark.parametrize("load", ["type0", "type1", "type2", "type3", "type6"])
def test_reloading_changes_nothing(spark, load):
    images = scd.clean_images(scd.staging_images(_staging(spark)))
    dim = _dim(spark)
    day = D(2027, 1, 4)
    run = {
        "type0": lambda d: scd.scd_type0(d, images),
        "type1": lambda d: scd.scd_type1(d, images),
        "type2": lambda d: scd.scd_type2(d, images, day),
        "type3": lambda d: scd.scd_type3(d, images),
        "type6": lambda d: scd.scd_type6(d, images, day),
    }[load]
    once = run(dim).cache()
    twice = run(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_type4_load_of_the_same_images_archives_nothing(spark, tmp_path, sf0001):
    days = [D(2027, 1, 4), D(2027, 1, 5), D(2027, 1, 4)]
    sizes = [scd_jobs.load_type4_history(spark, sf0001, day, str(tmp_path)).count() for day in days]
    assert sizes[0] > 0 and sizes[1:] == [sizes[0]] * 2


def test_audit_statuses(spark):
    dim = _dim(spark).unionByName(frame(spark, "dim_customer", [
        (7, "G", "g", "T", None, D(2020, 1, 1), D(2021, 1, 1), False)]))
    staging = _staging(spark, [(4, "D", "d", "W", STAMP), (7, "G", "g", "T", STAMP),
                               (6, "F", "f", "U", STAMP), (6, "F2", "f", "U", STAMP)])
    got = {r.customer_id: r.status
           for r in scd.scd_load_audit(dim, scd.staging_images(staging)).collect()}
    assert got == {1: "changed", 2: "changed", 3: "unchanged", 4: "unchanged", 5: "new",
                   6: "conflict", 7: "reopened"}


def test_integrity_and_as_of(spark):
    rows = [(1, "a", None, None, None, D(2020, 1, 1), D(2021, 1, 1), False),
            (1, "b", None, None, None, D(2021, 1, 1), None, True),
            (2, "c", None, None, None, D(2020, 1, 1), None, True),
            (2, "d", None, None, None, D(2022, 1, 1), None, True),
            (3, "e", None, None, None, D(2020, 1, 1), D(2020, 1, 1), False),
            (3, "f", None, None, None, D(2020, 1, 1), None, None),
            (4, "g", None, None, None, D(2020, 1, 1), None, True),
            (4, "g", None, None, None, D(2020, 1, 1), None, True)]
    dim = frame(spark, "dim_customer", rows)
    for rows_per_chunk in (1, 1_000_000):
        got = {r.customer_id: (r.current_rows, r.overlapping)
               for r in scd.dimension_integrity(dim, rows_per_chunk=rows_per_chunk).collect()}
        assert got == {2: (2, True), 3: (0, False)}
    valid = sorted(r.name for r in scd.rows_valid_on(dim, D(2020, 6, 30)).collect())
    assert valid == ["a", "c", "f", "g"]


def test_replay_matches_sequential_model(spark, tmp_path):
    rng = random.Random(11)
    dim_rows = [(k, f"n{k}", f"e{k}", f"a{k}", None, D(2020, 1, 1), None, rng.random() < 0.9)
                for k in range(1, 30)]
    staging_rows = []
    for _ in range(120):
        k = rng.randint(1, 35)
        when = TS(2026, 12, rng.randint(1, 6), rng.randint(0, 2))
        staging_rows.append((k, rng.choice([f"n{k}", f"N{k}", None]), f"e{k}",
                             rng.choice([f"a{k}", f"b{k}"]), when))
    base = tmp_path / "tables"
    base.mkdir()
    frame(spark, "dim_customer", dim_rows).write.parquet(str(base / "dim_customer.parquet"))
    frame(spark, "staging_customer", staging_rows).write.parquet(str(base / "staging_customer.parquet"))
    got = scd_jobs.replay_type2(spark, str(base), run_dir=str(tmp_path / "run")).collect()
    want = models.replay([(r[0], r[1], r[2], r[3], r[5], r[6], r[7]) for r in dim_rows],
                         staging_rows)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


# --- allocation and change requests ----------------------------------------------------------

def test_allocation_worked_case(spark):
    students = frame(spark, "students", [
        (1, "s1", Decimal("9.50"), ["P"]), (2, "s2", Decimal("9.00"), ["P", "Q"]),
        (3, "s3", Decimal("9.00"), ["Q", "Z", "U", None, "R"]), (4, "s4", Decimal("8.00"), None),
        (5, "s5", None, ["P", None, None, None, None, "R"])])
    subjects = frame(spark, "subjects", [("P", "p", 1), ("Q", "q", 1), ("R", "r", 2), ("Z", "z", 0)])
    got = {r.student_id: r.subject_id
           for r in allocation.allocate(spark, students, subjects).collect()}
    assert got == {1: "P", 2: "Q", 3: "R"}


@pytest.mark.parametrize("seed", [1, 2])
def test_allocation_matches_serial_model(spark, seed):
    rng = random.Random(seed)
    subjects = {f"S{i}": rng.choice([None, 0, 1, 2, 3, 8]) for i in range(8)}
    students = []
    for sid in range(1, 200):
        gpa = None if rng.random() < 0.05 else Decimal(rng.choice(["6.00", "7.50", "8.25", "9.00"]))
        choices = None if rng.random() < 0.05 else [
            rng.choice([None, "S0", "S1", "S1", "S2", "X9", *subjects]) for _ in range(rng.randint(0, 7))]
        students.append((sid, f"s{sid}", gpa, choices))
    got = {r.student_id: r.subject_id for r in allocation.allocate(
        spark, frame(spark, "students", students),
        frame(spark, "subjects", [(k, k, v) for k, v in subjects.items()])).collect()}
    want = models.allocate([(s[0], s[2], s[3]) for s in students], subjects)
    assert got == want


def test_change_requests_worked_case(spark):
    allot = frame(spark, "subject_allotments", [("a", "P", True)])
    t = [TS(2026, 8, 1, h) for h in range(5)]
    reqs = frame(spark, "subject_requests", [("a", "P", t[0]), ("b", "P", t[1]), ("a", "Q", t[2]),
                                             ("a", "Q", t[3]), ("a", "P", t[4])])
    got = sorted(map(tuple, change_requests.apply_change_requests(allot, reqs).collect()))
    assert got == [("a", "P", False), ("a", "P", True), ("a", "Q", False), ("b", "P", True)]


@pytest.mark.parametrize("rows_per_chunk", [4, 1_000_000])
def test_change_requests_match_sequential_model(spark, rows_per_chunk):
    rng = random.Random(9)
    students = ["R1", "R1 ", "r1", "R2", "R3"]
    allot = [(s, rng.choice(["P", "Q", None]), rng.choice([True, False, None]))
             for s in students for _ in range(rng.randint(0, 2))]
    reqs = [(rng.choice(students), rng.choice(["P", "Q", "S", None]),
             TS(2026, 8, 1, 0, rng.randint(0, 59))) for _ in range(150)]
    got = change_requests.apply_change_requests(
        frame(spark, "subject_allotments", allot), frame(spark, "subject_requests", reqs),
        rows_per_chunk=rows_per_chunk).collect()
    want = models.change_requests(allot, reqs)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_enrolment_reads_the_effective_requests_once(spark):
    """Several reads in one stage would hold that many sorted copies of the requests in a task."""
    held = spark.createDataFrame([("a", "X", True)], "student_id string, subject_id string, is_valid boolean")
    asked = spark.createDataFrame([("a", "Y", dt.datetime(2026, 8, 1))],
                                  "student_id string, subject_id string, requested_at timestamp_ntz")
    plan = change_requests.enrolment_by_day(held, asked)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Union" not in plan


def test_enrolment_follows_the_requests_day_by_day(spark):
    rng = random.Random(12)
    students = ["R1", "R1 ", "r1", "R2", "R3", "R4"]
    allot = [(s, rng.choice(["P", "Q", None]), rng.choice([True, True, None]))
             for s in students for _ in range(rng.randint(0, 3))]
    reqs = [(rng.choice(students), rng.choice(["P", "Q", "S", None]),
             TS(2026, 8, rng.randint(1, 9), rng.randint(0, 2))) for _ in range(60)]
    got = change_requests.enrolment_by_day(
        frame(spark, "subject_allotments", allot), frame(spark, "subject_requests", reqs), rows_per_chunk=7)

    def holders(until):
        rows = models.change_requests(allot, [r for r in reqs if r[2] < until])
        return {(subject, student) for student, subject, valid in rows if valid and subject}

    want = set()
    for day in range(1, 10):
        before, after = holders(TS(2026, 8, day)), holders(TS(2026, 8, day + 1))
        for subject in {s for s, _ in before ^ after}:
            joined, departed, enrolled = (sum(s == subject for s, _ in rows)
                                          for rows in (after - before, before - after, after))
            want.add((subject, TS(2026, 8, day).date(), joined, departed, enrolled))
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)


# --- reports --------------------------------------------------------------------------------

def test_above_average_departments_worked_case(spark):
    emp = spark.createDataFrame(
        [(1, 1, Decimal(100)), (2, 1, Decimal(200)), (3, 1, None), (4, 2, Decimal(30)),
         (5, 2, Decimal(30)), (6, 2, Decimal(90)), (7, 3, Decimal(90))],
        "employee_id long, department_id int, salary decimal(19,4)")
    dep = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "department_id int, name string")
    got = [tuple(r) for r in reports.above_average_departments(emp, dep).collect()]
    assert got == [("one", Decimal("150.00000000"), 3)]


def test_top_products_keep_ties(spark):
    lines = frame(spark, "order_lines", [_line(i, 1, p, q) for i, (p, q) in enumerate(
        [(1, 9), (2, 8), (3, 8), (4, 7), (5, 6), (6, 6), (7, 5), (8, None)])])
    prods = frame(spark, "products", [(p, f"p{p}", None, None, None, None, None, 1, False)
                                      for p in range(1, 9)])
    got = sorted((r.product_id, r.rank) for r in reports.top_products_per_category(lines, prods).collect())
    assert got == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 5), (6, 5)]


def test_wall_clock_values_ignore_the_session_zone(spark):
    values = [TS(2026, 3, 8, 2, 30, 0, 123456), TS(1969, 12, 31, 23, 59, 59, 500000),
              TS(2026, 11, 1, 1, 30)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    want = [round((v - TS(1970, 1, 1)).total_seconds() * 1_000_000) for v in values]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(dates.wall_clock_micros("t")).collect()] == want
            lit = spark.range(1).select(dates.wall_clock_literal(TS(2026, 6, 14)).alias("x")).first().x
            assert lit == TS(2026, 6, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("seed", [4, 5])
def test_updates_match_sequential_model(spark, seed):
    rng = random.Random(seed)
    lines = []
    for line_id in range(1, 80):
        oid, pid = rng.randint(1, 12), rng.randint(1, 6)
        lines.append((line_id, oid, pid, rng.choice([None, 1, 4, 9]),
                      rng.choice([None, Decimal("2.5000")]), rng.choice([None, 0.1])))
    calls = [(seq, rng.choice([None, *range(1, 14)]), rng.choice([None, *range(1, 8)]),
              rng.choice([None, 0, 3, 20]), rng.choice([None, Decimal("9.9900")]),
              rng.choice([None, 0.25])) for seq in rng.sample(range(1000), 60)]
    stock = {p: rng.choice([None, 0, 10]) for p in range(1, 7)}
    acts = frame(spark, "order_actions", [action(s, "update", o, p, q, pr, d) for s, o, p, q, pr, d in calls])
    line_df = frame(spark, "order_lines", lines)
    prods = frame(spark, "products", [product(p, s) for p, s in stock.items()])
    want_status, want_lines, want_stock = models.update(lines, calls, stock)
    assert {r.seq: r.status for r in orders.update_outcomes(acts, line_df).collect()} == want_status
    assert {r.line_id: tuple(r) for r in orders.update_lines(acts, line_df).collect()} == want_lines
    assert {r.product_id: r.units_in_stock
            for r in orders.update_stock(acts, line_df, prods).collect()} == want_stock


def test_placement_conserves_stock(spark, sf0001):
    from ledgerkit.sources.tables import read_table

    products = read_table(spark, sf0001, "products")
    decisions = orders.place_decisions(read_table(spark, sf0001, "order_actions"), products)
    after = admission.stock_after_run(products, decisions)
    placed = decisions.where("accepted").agg(F.sum("quantity")).first()[0] or 0
    before = products.agg(F.sum("units_in_stock")).first()[0]
    assert after.agg(F.sum("units_in_stock")).first()[0] + placed == before
    assert decisions.where("accepted AND _stock0 IS NULL").count() == 0


def test_late_actions_in_chunks_match_a_plain_scan(spark):
    rng = random.Random(12)
    rows = []
    for seq in range(1, 400):
        lag = rng.choice([0, 0, 0, 30, 4000, 90_000])
        rows.append(action(seq * 5, "place", 1, 1, 1,
                           at=TS(2026, 1, 1) + dt.timedelta(seconds=seq * 60 - lag)))
    acts = frame(spark, "order_actions", rows)
    got = {r.seq: r.lateness_seconds for r in orders.late_actions(acts, rows_per_chunk=13).collect()}
    want, high = {}, None
    for r in sorted(rows):
        if high is not None and (high - r[7]).total_seconds() > 3600:
            want[r[0]] = int((high - r[7]).total_seconds())
        high = r[7] if high is None else max(high, r[7])
    assert got == want


def test_allocation_invariants_on_tables(spark, sf001):
    from ledgerkit.plans import allocation_jobs
    from ledgerkit.sources.tables import read_table

    allotted = allocation_jobs.allotments(spark, sf001)
    missing = allocation_jobs.unallotted_students(spark, sf001)
    seats = {r.subject_id: r.remaining_seats for r in read_table(spark, sf001, "subjects").collect()}
    taken = {r.subject_id: r["count"] for r in allotted.groupBy("subject_id").count().collect()}
    assert all(seats[s] is not None and n <= seats[s] for s, n in taken.items())
    ids = [r.student_id for r in allotted.select("student_id").union(missing).collect()]
    students = read_table(spark, sf001, "students").count()
    assert len(ids) == len(set(ids)) == students
    left = {r.subject_id: r.remaining_seats for r in allocation_jobs.seats_left(spark, sf001).collect()}
    assert all(left[s] >= 0 for s in taken)
