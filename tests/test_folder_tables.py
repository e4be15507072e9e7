"""Streaming jobs read tables stored as folders of files, and go on where they stopped."""

from __future__ import annotations

import pytest

from ledgerlens.plans import analytics, streams
from ledgerlens.sources.lake import parquet_write
from ledgerlens.sources.tables import SourceTables


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("folder-tables"))
    for name in ("dim_user", "dim_asset", "fact_trade", "fact_order"):
        SourceTables(spark, sf0001).read(name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [streams.stream_daily_revenue, streams.stream_order_status_mix,
                                 streams.stream_trade_dedup_sink, streams.order_log_upsert,
                                 streams.incremental_user_daily_merge])
def test_a_folder_gives_the_result_of_one_file(spark, sf0001, folder_tables, job):
    want = sorted(map(repr, job(spark, sf0001).collect()))
    assert want
    assert sorted(map(repr, job(spark, folder_tables).collect())) == want
    assert sorted(map(repr, job(spark, folder_tables).collect())) == want  # nothing is counted twice


def test_order_mix_follows_the_batch_result(spark, folder_tables):
    live = {r.status: r.cnt for r in streams.stream_order_status_mix(spark, folder_tables).collect()}
    assert live == {r.status: r.cnt for r in analytics.order_status_mix(spark, folder_tables).collect()}


def test_an_overwrite_leaves_no_old_partitions(spark, scratch):
    path = f"{scratch}/t"
    parquet_write(spark.createDataFrame([(1, "a"), (2, "b")], "id int, day string"), path, "day")
    parquet_write(spark.createDataFrame([(3, "a")], "id int, day string"), path, "day")
    assert [r.id for r in spark.read.parquet(path).collect()] == [3]
