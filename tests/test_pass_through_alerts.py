"""Live pass-through alerts equal one look at all data, whatever arrives when; and the risk
review adds up what the screens find."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.risk import risk_cases
from ledgerlens.plans import analytics, streams
from ledgerlens.plans.behaviour_sql import STREAM_PASS_THROUGH_ALERTS_SQL
from ledgerlens.streaming.alerts import PassThroughAlerts, cash_events, stream_pass_through_alerts, trade_events
from ledgerlens.streaming.versions import VersionedTable

from compare import assert_same, duck
from test_streaming import land, stage

START = dt.datetime(2026, 3, 1)
CASH = "id long, user_id long, direction string, amount_usd decimal(24,8), ts timestamp_ntz"
TRADE = "trade_id long, user_id long, amount decimal(24,8), ts timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(streams.stream_pass_through_alerts(spark, source), duck(source), STREAM_PASS_THROUGH_ALERTS_SQL)


def test_late_files_and_restarts_give_the_same_alerts(spark, odd_dir, scratch):
    """Trades arrive from the newest file to the oldest, cash the other way round."""
    cash = land(odd_dir, "fact_deposit_withdraw", os.path.join(scratch, "cash"), parts=3)
    trades = land(odd_dir, "fact_trade", os.path.join(scratch, "trades"), parts=3, reverse=True)
    for landed in (1, 3, 3):
        stage(cash, os.path.join(scratch, "in_cash"), landed)
        stage(trades, os.path.join(scratch, "in_trades"), landed)
        out = stream_pass_through_alerts(spark, (os.path.join(scratch, "in_cash"), "*.parquet"),
                                         (os.path.join(scratch, "in_trades"), "*.parquet"), os.path.join(scratch, "work"))
    assert_same(out, duck(odd_dir), STREAM_PASS_THROUGH_ALERTS_SQL)


def test_small_files_share_a_batch(spark, odd_dir, scratch):
    tables = ("fact_deposit_withdraw", "fact_trade")
    for table in tables:
        land(odd_dir, table, os.path.join(scratch, f"{table}.parquet"), parts=3)
    assert_same(streams.stream_pass_through_alerts(spark, scratch), duck(odd_dir), STREAM_PASS_THROUGH_ALERTS_SQL)
    folder = streams.job_folder(spark, "stream_pass_through_alerts", scratch, *tables)
    assert VersionedTable(spark, f"{folder}/events").versions() == [0]


def test_late_rows_add_change_and_cancel_alerts(spark, scratch):
    """Made-up movements: hour of each event in brackets."""
    alerts = PassThroughAlerts(spark, os.path.join(scratch, "alerts"))

    def cash(*rows):
        return cash_events(spark.createDataFrame([(i, 1, d, Decimal(5), START + dt.timedelta(hours=h)) for i, d, h in rows], CASH))

    def trades(*hours):
        return trade_events(spark.createDataFrame([(h, 1, Decimal(5), START + dt.timedelta(hours=h)) for h in hours], TRADE))

    def standing():
        return {r.withdrawal_id: r.deposit_id for r in alerts.read().collect()}

    batches = [
        (cash((1, "deposit", 0), (2, " WITHDRAW", 72), (3, "WITHDRAW", 73)), {2: 1}),  # 73 hours are too long
        (cash((4, "DEPOSIT", 50)), {2: 4, 3: 4}),                                     # a closer deposit, late
        (trades(73), {2: 4}),                                                       # a trade at the same moment
        (cash((4, "DEPOSIT", 50), (4, "DEPOSIT", 50)), {2: 4}),                        # repeated rows
        (trades(60), {}),
        (cash((5, "DEPOSIT", 61)), {2: 5}),
        (trades(), {2: 5}),
    ]
    for i, (batch, want) in enumerate(batches):
        alerts.handle(batch, i)
        assert standing() == want
    alerts.handle(batches[-2][0], len(batches) - 2)  # replayed after a stop
    assert standing() == {2: 5}


def test_any_order_of_arrival_ends_alike(spark, scratch):
    rng = np.random.default_rng(3)
    at = [START + dt.timedelta(hours=int(h)) for h in rng.integers(0, 400, 160)]
    cash = [(i, int(rng.integers(1, 4)), ["DEPOSIT", "WITHDRAW"][i % 2], Decimal(1), at[i]) for i in range(100)]
    trades = [(i, int(rng.integers(1, 4)), Decimal(1), at[i]) for i in range(100, 160)]
    want = set()
    for w in (r for r in cash if r[2] == "WITHDRAW"):
        before = [(r[4], r[0]) for r in cash if r[2] == "DEPOSIT" and r[1] == w[1] and r[4] <= w[4]]
        if before and w[4] - max(before)[0] <= dt.timedelta(hours=72) and not any(
                t[1] == w[1] and max(before)[0] <= t[3] <= w[4] for t in trades):
            want.add((w[0], max(before)[1]))
    events = cash_events(spark.createDataFrame(cash, CASH)).union(trade_events(spark.createDataFrame(trades, TRADE)))
    for seed in (1, 2):
        alerts = PassThroughAlerts(spark, os.path.join(scratch, str(seed)))
        for part in range(4):
            alerts.handle(events.where(F.pmod(F.hash("ts", "id", F.lit(seed)), F.lit(4)) == part), part)
        assert {(r.withdrawal_id, r.deposit_id) for r in alerts.read().collect()} == want
    assert len(want) > 5


def test_cases_join_the_findings_of_all_screens(spark):
    volumes = spark.createDataFrame([(1, 4.5), (9, 3.1)], "user_id long, volume_z double")
    withdrawals = spark.createDataFrame([(1,), (1,), (2,)], "user_id long")
    pairs = spark.createDataFrame([(1, 1), (1, 3), (3, 1)], "buyer_id long, seller_id long")
    got = {tuple(r) for r in risk_cases(volumes, withdrawals, pairs).collect()}
    assert got == {(1, 4.5, 2, 3, 3), (9, 3.1, 0, 0, 1), (2, None, 1, 0, 1), (3, None, 0, 2, 1)}


def test_review_counts_every_finding(spark, odd_dir):
    for _ in range(2):
        got = analytics.account_risk_review(spark, odd_dir).collect()
    assert len(got) == len({r.user_id for r in got})
    assert sum(r.pass_through for r in got) == analytics.pass_through_withdrawals(spark, odd_dir).count()
    outliers = {r.user_id: r.z_score for r in analytics.gmv_outliers(spark, odd_dir).collect()}
    assert all(abs(r.volume_z - outliers[r.user_id]) <= 0.0051 for r in got if r.user_id in outliers)
    assert all(r.screens == (r.volume_z is not None) + (r.pass_through > 0) + (r.wash_pairs > 0) for r in got)
