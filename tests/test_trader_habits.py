"""Segment behaviour, assets held together, rolling traders and unusual days against plain
computations."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.baskets import assets_held_together
from ledgerlens.operators.rolling import rolling_active_traders, trader_sketches
from ledgerlens.operators.seasonal import unusual_revenue_days
from ledgerlens.plans import analytics
from ledgerlens.plans.behaviour_sql import UNUSUAL_REVENUE_DAYS_SQL
from ledgerlens.sources.tables import SourceTables
from ledgerlens.streaming.rolling import stream_active_traders

from compare import assert_same, duck
from test_streaming import land, stage

START = dt.date(2026, 1, 1)
HELD = "trade_id long, user_id long, base_asset_id int, side string, qty decimal(24,8)"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_unusual_days_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(analytics.unusual_revenue_days(spark, source), duck(source), UNUSUAL_REVENUE_DAYS_SQL)


def test_an_outlier_does_not_shift_its_baseline(spark):
    """Made-up fees of 10 or 12 a day, and 1000 on the last day but seven."""
    days = [START + dt.timedelta(days=i) for i in range(100)]
    rows = [(i, Decimal(1000 if i == 92 else 10 + 2 * (i // 7 % 2)), dt.datetime.combine(d, dt.time(23, 59))) for i, d in enumerate(days)]
    got = {r.trade_date: r for r in unusual_revenue_days(
        spark.createDataFrame(rows + rows[:9], "trade_id long, fee decimal(20,8), ts timestamp_ntz")).collect()}
    assert sorted(got) == days[84:]
    assert [d for d in got if got[d].unusual] == [days[92]]
    assert (got[days[92]].baseline, got[days[92]].spread) == (11, 1) and (got[days[99]].baseline, got[days[99]].spread) == (11, 1)
    assert abs(got[days[92]].score - 989 / 1.4826) < 1e-9


def test_rules_match_counting_all_sets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(200)), int(rng.integers(1, 13)), ["BUY", " buy", "SELL", "GIFT"][rng.integers(4)], Decimal(int(rng.integers(1, 9))))
            for i in range(1500)]
    held = {}
    for _, user, asset, side, qty in rows:
        sign = {"BUY": 1, "SELL": -1}.get(side.strip().upper(), 0)
        held[user, asset] = held.get((user, asset), 0) + sign * qty
    baskets = {}
    for (user, asset), qty in held.items():
        if qty > 0:
            baskets.setdefault(user, set()).add(asset)
    n, count = len(baskets), {}
    for assets in baskets.values():
        for size in range(1, len(assets) + 1):
            for found in combinations(sorted(assets), size):
                count[found] = count.get(found, 0) + 1
    want = {}
    for found, accounts in count.items():
        if len(found) > 1 and 100 * accounts >= 2 * n:
            for one in found:
                rest = tuple(a for a in found if a != one)
                want[",".join(map(str, rest)), one] = (accounts, accounts / n, accounts / count[rest], accounts / count[rest] / (count[one,] / n))
    got = {(r.antecedent, r.consequent): tuple(r)[2:] for r in assets_held_together(
        spark.createDataFrame(rows + rows[:99], HELD), least_percent=2).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    assert all(np.allclose(got[k], want[k], rtol=1e-12) for k in got)
    assert assets_held_together(spark.createDataFrame([], HELD)).count() == 0


def test_segment_figures_match_pandas(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    trades = t.trades.where("user_id IS NOT NULL").dropDuplicates(["trade_id"]).toPandas()
    segments = analytics.rfm_segments(spark, odd_dir).select("user_id", "segment").toPandas()
    altcoins = {r.asset_id for r in t.assets.collect() if r.category.strip().lower() == "altcoin"}
    rows = trades.merge(segments, on="user_id").assign(day=lambda d: pd.to_datetime(d.ts).dt.date, value=lambda d: d.amount.astype(float))
    got = {r.segment: r for r in analytics.segment_behaviour(spark, odd_dir).collect()}
    assert sum(r.traders for r in got.values()) == len(segments)
    for name, part in rows.groupby("segment"):
        alt = part.value[part.base_asset_id.isin(altcoins)].sum()
        want = (part.user_id.nunique(), len(part), part.value.median(), len(part) / len(part[["user_id", "day"]].drop_duplicates()),
                part.groupby("user_id").base_asset_id.nunique().mean(), 100 * alt / part.value.sum())
        assert np.allclose(tuple(got[name])[1:], want, rtol=1e-9)


def exact_periods(trades, users):
    """Per channel and day, the sets that the estimates stand for."""
    active = trades.merge(users, on="user_id")
    first, last = active.day.min(), active.day.max()
    for channel, part in active.groupby("channel"):
        by_day = part.groupby("day").user_id.agg(set).to_dict()
        for i in range((last - first).days + 1):
            def union(a, b):
                return set().union(*(by_day.get(first + dt.timedelta(days=j), ()) for j in range(i - a, i - b + 1)))
            month, before = union(29, 0), union(59, 30)
            yield (channel, first + dt.timedelta(days=i)), (len(union(6, 0)), len(month), len(month & before)), len(month | before)


def test_rolling_traders_from_summaries_added_in_parts(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    paths = land(odd_dir, "fact_trade", os.path.join(scratch, "all"), parts=3, reverse=True)
    for landed in (1, 3):
        stage(paths, os.path.join(scratch, "landing"), landed)
        out = stream_active_traders(spark, os.path.join(scratch, "landing"), "*.parquet", t.users, os.path.join(scratch, "work"))
    trades = t.trades.where("user_id IS NOT NULL").select("user_id", F.to_date("ts").alias("day")).distinct().toPandas()
    users = t.users.selectExpr("user_id", "lower(trim(reg_channel)) AS channel").toPandas()
    want = {key: counts for key, counts, _ in exact_periods(trades, users)}
    assert {(r.channel, r.d): tuple(r)[2:] for r in out.collect()} == want  # small sets are kept exactly


def test_rolling_estimates_of_many_traders_stay_within_five_percent(spark):
    users = spark.range(120_000).select(F.col("id").alias("user_id"), F.lit(" KOL").alias("reg_channel"))
    day = F.pmod(F.hash("user_id", "k"), F.lit(70)).cast("int")
    trades = (users.crossJoin(spark.range(2).withColumnRenamed("id", "k"))
              .select("user_id", F.date_add(F.lit(START), day).cast("timestamp_ntz").alias("ts")))
    got = {(r.channel, r.d): r for r in rolling_active_traders(trader_sketches(trades, users)).collect()}
    pairs = trades.select("user_id", F.to_date("ts").alias("day")).toPandas()
    exact = list(exact_periods(pairs, users.selectExpr("user_id", "'kol' AS channel").toPandas()))
    assert len(exact) == len(got) == 70
    for key, (week, month, returning), both in exact:
        r = got[key]
        assert abs(r.traders_7d - week) <= 0.05 * week and abs(r.traders_30d - month) <= 0.05 * month
        assert abs(r.returning_30d - returning) <= 0.05 * both
