"""Streams give the batch answer whatever the batch boundaries, across restarts and replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import kpis, orders
from ledgerlens.plans import streams
from ledgerlens.sources.tables import SourceTables
from ledgerlens.streaming import orders as so
from ledgerlens.streaming import trades as st
from ledgerlens.streaming.versions import VersionedTable


def land(source: str, table: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Split a table into ``parts`` files in row order, as if landed one after another."""
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    n = data.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def stage(paths: list[str], landing: str, upto: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return SourceTables(spark, odd_dir)


def test_trade_sink_restart_and_replay(spark, odd_dir, odd_tables, scratch):
    paths = land(odd_dir, "fact_trade", os.path.join(scratch, "all"), parts=4)
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    stage(paths, landing, 2)
    st.stream_trade_dedup_sink(spark, landing, "*.parquet", work)
    stage(paths, landing, 4)
    out = st.stream_trade_dedup_sink(spark, landing, "*.parquet", work)
    want = odd_tables.trades.dropDuplicates(["trade_id"])
    assert rows(out) == rows(want)
    sink = st.TradeSink(spark, f"{work}/sink")
    sink.handle(spark.read.parquet(paths[1]), 1)
    assert out.count() == want.count()


def test_daily_revenue_stream(spark, odd_dir, odd_tables, scratch):
    paths = land(odd_dir, "fact_trade", os.path.join(scratch, "all"), parts=3)
    landing = os.path.join(scratch, "landing")
    stage(paths, landing, 3)
    out = st.stream_daily_revenue(spark, landing, "*.parquet", os.path.join(scratch, "work"))
    want = st.daily_revenue(st.with_trade_date(odd_tables.trades.dropDuplicates(["trade_id"])))
    assert rows(out) == rows(want.select("trade_date", "trades", "active_users", "gmv", "fee"))
    dau = {r.d: r.dau for r in kpis.daily_active_users(odd_tables.trades).collect()}
    assert {r.trade_date: r.active_users for r in out.collect()} == dau


@pytest.mark.parametrize("reverse", [False, True])
def test_order_streams_never_move_back(spark, odd_dir, odd_tables, scratch, reverse):
    paths = land(odd_dir, "fact_order", os.path.join(scratch, "all"), parts=4, reverse=reverse)
    landing = os.path.join(scratch, "landing")
    stage(paths, landing, 4)
    current = so.upsert_order_log(spark, landing, "*.parquet", os.path.join(scratch, "upsert"))
    want = orders.latest_order_versions(odd_tables.orders)
    assert rows(current) == rows(want)
    mix = so.stream_order_status_mix(spark, landing, "*.parquet", os.path.join(scratch, "mix"))
    want_mix = orders.status_counts(want)
    assert rows(mix) == rows(want_mix)
    assert mix.agg(F.sum("cnt")).first()[0] == odd_tables.orders.select("order_id").distinct().count()


def test_order_batch_writes_only_its_own_orders(spark, odd_tables, scratch):
    table = so.CurrentOrders(spark, os.path.join(scratch, "current"))
    table.merge(odd_tables.orders, 0)
    one = odd_tables.orders.where(F.col("order_id").isNotNull()).first()["order_id"]
    table.merge(odd_tables.orders.where(F.col("order_id") == one), 1)
    assert table.batches.read(1).count() == 1
    assert rows(table.read()) == rows(orders.latest_order_versions(odd_tables.orders))


def test_merged_order_batches_are_deleted(spark, odd_dir, odd_tables, scratch):
    paths = land(odd_dir, "fact_order", os.path.join(scratch, "all"), parts=6)
    table = so.CurrentOrders(spark, os.path.join(scratch, "current"), merge_after=2)
    for i, p in enumerate(paths):
        table.merge(spark.read.parquet(p), i)
    assert (table.base.versions(), table.batches.versions()) == ([3], [4, 5])
    assert rows(table.read()) == rows(orders.latest_order_versions(odd_tables.orders))


def test_status_mix_goes_on_after_a_stop(spark, odd_dir, odd_tables, scratch):
    paths = land(odd_dir, "fact_order", os.path.join(scratch, "all"), parts=3)
    landing = os.path.join(scratch, "landing")
    for landed in (2, 3):
        stage(paths, landing, landed)
        mix = so.stream_order_status_mix(spark, landing, "*.parquet", os.path.join(scratch, "mix"))
    assert rows(mix) == rows(orders.status_counts(orders.latest_order_versions(odd_tables.orders)))


def test_replayed_order_batch_leaves_the_table_unchanged(spark, odd_dir, odd_tables, scratch):
    paths = land(odd_dir, "fact_order", os.path.join(scratch, "all"), parts=3)
    table = so.CurrentOrders(spark, os.path.join(scratch, "current"), merge_after=2)
    for i, p in enumerate(paths):
        table.merge(spark.read.parquet(p), i)
    want = rows(orders.latest_order_versions(odd_tables.orders))
    assert rows(table.read()) == want
    table.merge(spark.read.parquet(paths[1]), 1)
    table.merge(spark.read.parquet(paths[0]), 3)
    assert rows(table.read()) == want


def test_replaced_table_file_is_read_again(spark, odd_dir, scratch):
    for table, job in (("fact_trade", streams.stream_trade_dedup_sink), ("fact_order", streams.order_log_upsert)):
        data = pq.read_table(os.path.join(odd_dir, f"{table}.parquet"))
        for part in (data.slice(0, data.num_rows // 2), data, data):
            pq.write_table(part, os.path.join(scratch, f"{table}.parquet"))
            got = rows(job(spark, scratch).select(job_key := f"{table[5:]}_id"))
            assert got == rows(spark.createDataFrame(part.select([job_key]).to_pandas()).distinct())


def test_job_goes_on_in_its_folder_until_a_known_file_changes(spark, odd_dir, scratch):
    folder = os.path.join(scratch, "fact_trade.parquet")
    paths = land(odd_dir, "fact_trade", os.path.join(scratch, "all"), parts=3)
    seen = []
    for landed in (1, 2, 2, 3):
        stage(paths, folder, landed)
        seen.append(streams.job_folder(spark, "job", scratch, "fact_trade"))
    assert len(set(seen)) == 1
    os.utime(os.path.join(folder, "part-001.parquet"), (1, 1))
    assert streams.job_folder(spark, "job", scratch, "fact_trade") not in seen


@pytest.mark.parametrize("job", ["stream_trade_dedup_sink", "stream_daily_revenue"])
def test_small_files_share_a_batch(spark, odd_dir, scratch, job):
    land(odd_dir, "fact_trade", os.path.join(scratch, "fact_trade.parquet"), parts=3)
    getattr(streams, job)(spark, scratch)
    folder = streams.job_folder(spark, job, scratch, "fact_trade")
    assert VersionedTable(spark, f"{folder}/sink").versions() == [0]
