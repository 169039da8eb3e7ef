"""Streams fed in several micro-batches end as the batch jobs, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerkit.plans import order_jobs, scd_jobs, stream_jobs
from ledgerkit.plans.sql import load_sql
from ledgerkit.sources.tables import read_table
from ledgerkit.streaming import dimension_streams
from tests.oracle import assert_same, multiset, spark_rows

OTHER_TABLES = ["products", "order_lines", "order_headers", "dim_customer", "subject_allotments"]


def split_table(src: str, dst: str, table: str, parts: list, first_time: int = 1_700_000_000,
                others: list[str] = OTHER_TABLES):
    """Write ``parts`` (row masks) of ``table`` as separate files with increasing times."""
    os.makedirs(dst, exist_ok=True)
    for name in others:
        if name != table:
            shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    for i, mask in enumerate(parts):
        path = os.path.join(dst, f"{table}-{i:03d}.parquet")
        pq.write_table(data.filter(mask), path)
        os.utime(path, (first_time + i, first_time + i))
    return data


def seq_parts(data, n: int):
    seqs = sorted(data.column("seq").to_pylist())
    cuts = [seqs[len(seqs) * k // n] for k in range(1, n)]
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = pc.greater_equal(data.column("seq"), lo) if lo is not None else None
        if hi is not None:
            upper = pc.less(data.column("seq"), hi)
            mask = upper if mask is None else pc.and_(mask, upper)
        out.append(mask)
    return out


def random_parts(data, n: int, seed: int):
    rng = random.Random(seed)
    arr = pa.array([rng.randrange(n) for _ in range(data.num_rows)])
    return [pc.equal(arr, k) for k in range(n)]


@pytest.mark.parametrize("table,job,base", [
    ("subject_requests", stream_jobs.change_requests_from_stream, "subject_allotments"),
    ("staging_customer", stream_jobs.upsert_from_stream, "dim_customer")])
def test_keyed_streams_over_an_empty_table(spark, tmp_path, sf0001, table, job, base):
    live = str(tmp_path / "live")
    data = split_table(sf0001, live, table, [])
    pq.write_table(data.slice(0, 0), os.path.join(live, f"{table}.parquet"))
    assert job(spark, live).count() == pq.read_table(os.path.join(live, f"{base}.parquet")).num_rows


def test_validation_stream_in_batches(spark, tmp_path, sf0001):
    data = pq.read_table(os.path.join(sf0001, "order_actions.parquet"))
    live = str(tmp_path / "live")
    split_table(sf0001, live, "order_actions", random_parts(data, 3, 1))
    got = stream_jobs.validation_from_stream(spark, live, max_files_per_trigger=1)
    assert_same(got, load_sql("order_action_validation"), sf0001)


def test_change_requests_stream_with_late_rows(spark, tmp_path, sf0001):
    data = pq.read_table(os.path.join(sf0001, "subject_requests.parquet"))
    live = str(tmp_path / "live")
    split_table(sf0001, live, "subject_requests", random_parts(data, 3, 2))
    got = stream_jobs.change_requests_from_stream(spark, live, max_files_per_trigger=1)
    assert_same(got, load_sql("apply_change_requests"), sf0001)


def test_staging_upsert_stream_with_late_rows(spark, tmp_path, sf0001):
    data = pq.read_table(os.path.join(sf0001, "staging_customer.parquet"))
    live = str(tmp_path / "live")
    split_table(sf0001, live, "staging_customer", random_parts(data, 3, 3))
    got = stream_jobs.upsert_from_stream(spark, live, max_files_per_trigger=1)
    assert_same(got, load_sql("staging_customer_stream_upsert"), sf0001)


def test_upsert_stream_reports_each_conflict_once(spark, tmp_path):
    """Made-up rows: a late one adds a conflict, another settles one, and one key comes in every batch."""
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    batches = [[(1, "a", at(1, 8)), (2, "x", at(1, 8)), (2, "y", at(1, 8))],
               [(1, "b", at(2, 8)), (2, "z", at(2, 8)), (3, "p", at(2, 8)), (3, "q", at(2, 8))],
               [(1, "c", at(1, 8)), (2, "z", at(3, 8)), (3, "r", at(2, 9))]]
    live, root = tmp_path / "live", str(tmp_path / "state")
    live.mkdir()
    schema = pa.schema([("customer_id", pa.int64()), ("name", pa.string()), ("email", pa.string()),
                        ("address", pa.string()), ("extracted_at", pa.timestamp("us"))])
    dim = spark.createDataFrame([(1, "old", None, None)], "customer_id long, name string, email string, address string")
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist([dict(customer_id=k, name=n, extracted_at=t) for k, n, t in rows],
                                            schema=schema), live / f"{i}.parquet")
        stream = spark.readStream.schema("customer_id long, name string, email string, address string, "
                                         "extracted_at timestamp_ntz").parquet(str(live))
        ledger = dimension_streams.upsert_stream(spark, stream, dim, root)
    assert sorted(map(tuple, dimension_streams.upsert_conflicts(ledger).collect())) == [
        (1, dt.date(2024, 3, 1), 2), (2, dt.date(2024, 3, 1), 2)]
    got = dimension_streams.read_state(spark, ledger, dim, "customer_id").select("customer_id", "name")
    assert sorted(map(tuple, got.collect())) == [(1, "b"), (2, "z"), (3, "r")]


def test_staging_type2_stream_with_late_rows_equals_replay(spark, tmp_path, sf0001):
    data = pq.read_table(os.path.join(sf0001, "staging_customer.parquet"))
    live = str(tmp_path / "live")
    split_table(sf0001, live, "staging_customer", random_parts(data, 3, 4))
    got = stream_jobs.type2_from_stream(spark, live, max_files_per_trigger=1).collect()
    want = scd_jobs.replay_type2(spark, sf0001).collect()
    assert multiset(got) == multiset(want)


def test_replay_resumes_after_stop(spark, tmp_path, sf0001):
    run = str(tmp_path / "replay")
    scd_jobs.replay_type2(spark, sf0001, run_dir=run, stop_after=2)
    resumed = scd_jobs.replay_type2(spark, sf0001, run_dir=run).collect()
    fresh = scd_jobs.replay_type2(spark, sf0001).collect()
    assert multiset(resumed) == multiset(fresh)


def test_streams_with_compacted_logs(spark, tmp_path, sf0001):
    requests = pq.read_table(os.path.join(sf0001, "subject_requests.parquet"))
    live = str(tmp_path / "requests")
    split_table(sf0001, live, "subject_requests", random_parts(requests, 5, 6))
    got = stream_jobs.change_requests_from_stream(spark, live, max_files_per_trigger=1,
                                                  compact_every=2)
    assert_same(got, load_sql("apply_change_requests"), sf0001)
    staging = pq.read_table(os.path.join(sf0001, "staging_customer.parquet"))
    live = str(tmp_path / "staging")
    split_table(sf0001, live, "staging_customer", random_parts(staging, 5, 7))
    got = stream_jobs.upsert_from_stream(spark, live, max_files_per_trigger=1, compact_every=2)
    assert_same(got, load_sql("staging_customer_stream_upsert"), sf0001)
    got = stream_jobs.type2_from_stream(spark, live, max_files_per_trigger=1,
                                        compact_every=2).collect()
    assert multiset(got) == multiset(scd_jobs.replay_type2(spark, sf0001).collect())


def test_order_report_stream_in_batches_and_after_restart(spark, tmp_path, sf0001):
    lines = pq.read_table(os.path.join(sf0001, "order_lines.parquet"))
    parts = random_parts(lines, 3, 8)
    live = str(tmp_path / "live")
    split_table(sf0001, live, "order_lines", parts[:2])
    root = str(tmp_path / "state")
    stream_jobs.customer_orders_from_stream(spark, live, root=root, max_files_per_trigger=1)
    split_table(sf0001, live, "order_lines", parts)
    got = stream_jobs.customer_orders_from_stream(spark, live, root=root, max_files_per_trigger=1)
    assert_same(got, load_sql("customer_orders"), sf0001)


def test_order_report_of_two_streams_equals_batch(spark, tmp_path, sf0001):
    """Headers come before or after their lines, and the stream restarts in between."""
    live, root = str(tmp_path / "live"), str(tmp_path / "state")
    tables = {name: random_parts(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), 3, seed)
              for seed, name in enumerate(("order_headers", "order_lines"))}
    for count in (1, 3):
        for name, parts in tables.items():
            split_table(sf0001, live, name, parts[:count], others=["products", "dim_customer"])
        got = stream_jobs.customer_orders_from_two_streams(spark, live, root=root, max_files_per_trigger=1)
    assert_same(got, load_sql("customer_orders"), sf0001)


def rows_of(frame):
    return multiset(spark_rows(frame)[1])


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path, sf0001):
    live = tmp_path / "live"
    split_table(sf0001, str(live), "order_actions", [])
    data = pq.read_table(os.path.join(sf0001, "order_actions.parquet"))
    (live / "order_actions.parquet").mkdir()
    for i, mask in enumerate(seq_parts(data, 3)):
        pq.write_table(data.filter(mask), live / "order_actions.parquet" / f"part-{i}.parquet")
    got = stream_jobs.validation_from_stream(spark, str(live), root=str(tmp_path / "state"))
    assert rows_of(got) == rows_of(order_jobs.quarantined_actions(spark, sf0001))


def test_stream_of_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_jobs.validation_from_stream(spark, str(tmp_path), root=str(tmp_path / "state"))


@pytest.mark.parametrize("sizes", [(150, 60, 400), (60, 400, 90)])
def test_placement_resumes_with_other_batch_sizes(spark, sf0001, sizes):
    run = order_jobs.run_placement_batches(spark, sf0001, batch_rows=sizes[0], stop_after=1)
    order_jobs.run_placement_batches(spark, sf0001, run_dir=run, batch_rows=sizes[1], stop_after=1)
    order_jobs.run_placement_batches(spark, sf0001, run_dir=run, batch_rows=sizes[2])
    assert rows_of(order_jobs.batches_outcomes(spark, run)) == \
        rows_of(order_jobs.placement_outcomes(spark, sf0001))
    assert rows_of(order_jobs.batches_lines(spark, run)) == rows_of(order_jobs.placement_lines(spark, sf0001))


def test_calls_after_the_end_of_a_restartable_placement_count(spark, tmp_path, sf0001):
    data = pq.read_table(os.path.join(sf0001, "order_actions.parquet"))
    run, parts = str(tmp_path / "run"), seq_parts(data, 2)
    for name, mask in (("half", parts[0]), ("whole", None)):
        split_table(sf0001, str(tmp_path / name), "order_actions", [])
        pq.write_table(data if mask is None else data.filter(mask), tmp_path / name / "order_actions.parquet")
        order_jobs.run_placement_batches(spark, str(tmp_path / name), run_dir=run, batch_rows=300)
    assert rows_of(order_jobs.batches_lines(spark, run)) == rows_of(order_jobs.placement_lines(spark, sf0001))
