"""Distributed ranks and tiles equal SQL NTILE and per-group row numbers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.tiles import assign_tiles, global_rank, rank_within


@pytest.mark.parametrize("n", [1, 3, 5, 7, 23, 200])
def test_distributed_tiles_match_ntile(spark, n):
    rnd = random.Random(n)
    rows = [(i, rnd.randint(0, 4)) for i in range(n)]  # many ties
    df = spark.createDataFrame(rows, "user_id long, v long").repartition(5)
    order = [F.col("v").asc(), F.col("user_id").asc()]
    want = {r.user_id: r.t for r in df.withColumn("t", F.ntile(5).over(Window.orderBy(*order))).collect()}
    got = {r.user_id: r.t for r in assign_tiles(df, [("t", order)], 5).collect()}
    assert got == want


def test_seven_rows_give_larger_tiles_first(spark):
    df = spark.createDataFrame([(i, i) for i in range(7)], "user_id long, v long")
    got = [r.t for r in assign_tiles(df, [("t", [F.col("v")])], 5).orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("user_id")).repartition(7)
    ranks = [r.rank for r in global_rank(df, [F.col("user_id")]).orderBy("user_id").collect()]
    assert ranks == list(range(1000))


def test_rank_within_groups(spark):
    rows = [(i, i % 2, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "user_id long, g int, k long")
    order = [F.col("k").asc(), F.col("user_id").asc()]
    window = F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1
    small = {r.user_id: r.rank for r in df.withColumn("rank", window).collect()}
    big = {r.user_id: r.rank for r in rank_within(df, "g", order, "rank").collect()}
    assert small == big
    assert sorted(v for u, v in small.items() if u % 2 == 0) == list(range(150))
