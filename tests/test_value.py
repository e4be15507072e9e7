"""Levels, trader value, fill latency and chart data on small rows (all made up for the
test) with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerlens.operators import cash, levels, orders, value
from ledgerlens.plans.reports import chart_series
from ledgerlens.schemas import SCHEMAS


def ts(month: int, day: int, hour: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, 0, second)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def trade(tid, uid, when, side="BUY", qty="1", amount="1", fee="0"):
    return tid, uid, 1, "BTC/USDT", side, D("1"), D(qty), D(amount), D(fee), when


HISTORY = [
    (1, 1, 0, None, ts(1, 10)), (1, 1, 0, None, ts(1, 10)),
    (2, 1, 0, 0, ts(1, 20)),  # repeats the levels before it
    (3, 1, 1, 1, ts(3, 1)), (4, 1, 2, 1, ts(3, 1)),  # same moment: the later entry counts
    (5, 2, 3, 0, ts(2, 5)),
]


def test_periods_start_only_where_levels_change(spark):
    got = levels.level_periods(spark.createDataFrame(HISTORY, SCHEMAS["dim_user_history"]))
    assert [tuple(r) for r in got.orderBy("user_id", "valid_from").collect()] == [
        (1, 0, 0, ts(1, 10), ts(3, 1), False), (1, 2, 1, ts(3, 1), None, True), (2, 3, 0, ts(2, 5), None, True)]


def test_migration_takes_the_tier_at_both_ends_of_a_month(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = levels.vip_tier_migration(spark.createDataFrame(HISTORY, SCHEMAS["dim_user_history"]), users)
    assert rows(got) == [("2026-02", 0, 2, 1, D("100.0")), ("2026-03", 2, 2, 1, D("100.0")),
                         ("2026-03", 3, 3, 1, D("100.0"))]


def test_profit_is_rounded_once_away_from_zero(spark):
    trades = [trade(1, 1, ts(1, 1), " buy ", "0.5", "0.005"), trade(2, 2, ts(1, 1), "SELL", "0.00000001", "0.005"),
              trade(3, 3, ts(1, 1), "BUY", "1000000000000000", "1")]
    bars = [(1, 1, dt.date(2026, 1, 1), D(9), D(9), D(9), D(9), D(1)),
            (2, 1, dt.date(2026, 1, 2), D(9), D(9), D(9), D("0.00000002"), D(1))]
    got = value.trader_pnl(spark.createDataFrame(trades, SCHEMAS["fact_trade"]),
                           spark.createDataFrame(bars, SCHEMAS["fact_kline"]))
    # -0.00499999, 0.0049999999999998 and 20,000,000 - 1
    assert [r.pnl for r in got.orderBy("user_id").collect()] == [D("0.00"), D("0.00"), D("19999999.00")]


def test_any_trade_since_the_deposit_clears_a_withdrawal(spark):
    moves = [(1, 1, "DEPOSIT", 8, D(5), ts(1, 1)), (2, 1, "WITHDRAW", 8, D(4), ts(1, 9)),  # idle since the deposit
             (3, 2, "DEPOSIT", 8, D(5), ts(1, 1)), (4, 2, "WITHDRAW", 8, D(4), ts(1, 9)),  # traded in between
             (5, 3, "DEPOSIT", 8, D(5), ts(1, 1)), (6, 3, "WITHDRAW", 8, D(4), ts(1, 1)),  # traded at that moment
             (7, 4, "WITHDRAW", 8, D(4), ts(1, 9))]  # no deposit
    trades = [trade(1, 1, dt.datetime(2025, 12, 31)), trade(2, 1, ts(1, 5), amount="0"), trade(3, 2, ts(1, 5)),
              trade(4, 3, ts(1, 1)), trade(5, 1, ts(1, 10))]
    got = cash.pass_through_withdrawals(spark.createDataFrame(moves, SCHEMAS["fact_deposit_withdraw"]),
                                        spark.createDataFrame(trades, SCHEMAS["fact_trade"]))
    assert rows(got) == [(2, 1, D(4), ts(1, 9), 1, D(5), ts(1, 1))]


def test_latency_runs_to_the_first_fill(spark):
    def version(order, status, created, updated):
        return order, 1, 1, "BUY", None, D(1), status, created, updated

    log = [version(1, "OPEN", ts(1, 1), ts(1, 1)), version(1, "filled ", ts(1, 1), ts(1, 1, 0, 30)),
           version(1, "FILLED", ts(1, 1), ts(1, 2)), version(2, "FILLED", ts(1, 1), ts(1, 1, 2)),
           version(3, "CANCELED", ts(1, 1), ts(1, 1, 1))]
    got = orders.order_fill_latency(spark.createDataFrame(log, SCHEMAS["fact_order"]))
    assert rows(got) == [(1, dt.date(2026, 1, 1), 2, 3615.0, 1, 1)]


def test_both_arms_are_plotted_even_when_one_is_empty(spark):
    series = chart_series(spark.createDataFrame([(dt.date(2026, 1, 1), 3)], "d date, dau long"),
                          spark.createDataFrame([("BTC", D("1.50"))], "symbol string, fee decimal(38,2)"),
                          spark.createDataFrame([(7, 12.5)], "day_n int, rate double"),
                          spark.createDataFrame([(0.25, None)], "p1 double, p2 double"))
    assert [tuple(r) for df in series.values() for r in df.collect()] == [
        ("dau_trend", "2026-01-01", 3.0), ("fee_by_asset", "BTC", 1.5), ("retention", "7", 12.5),
        ("ab_test", "A", 25.0), ("ab_test", "B", None)]
