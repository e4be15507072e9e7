"""Cash flow, deposit-to-first-trade and login engagement on small hand-made rows
(all accounts, amounts and logins are made up for the test) with the awkward
cases: codes in other case or with spaces, repeated rows, zero amounts, reversals,
unknown and NULL accounts and a NULL device."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerlens.operators import cash, kpis
from ledgerlens.schemas import SCHEMAS


def ts(month: int, day: int, h: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, h)


USERS = [
    (1, ts(5, 1), "US", 1, "organic", None, 0),
    (2, ts(5, 15), "SG", 1, "organic", None, 0),
    (3, ts(6, 1), "JP", 0, "kol", None, 0),
    (4, ts(6, 3), "KR", 0, "kol", None, 0),
    (5, ts(6, 5), "GB", 2, "organic", None, 0),
]

CASH = [
    (1, 1, " deposit ", 8, D("100"), ts(5, 2, 10)),
    (1, 1, " deposit ", 8, D("100"), ts(5, 2, 10)),
    (2, 1, "WITHDRAW", 8, D("30"), ts(5, 2, 11)),
    (3, 2, "Deposit", 8, D("-40"), ts(5, 2, 12)),
    (4, 2, "withdraw", 8, D("-10"), ts(5, 2, 13)),
    (5, 3, "DEPOSIT", 8, D("0"), ts(5, 2, 14)),
    (6, 9, "DEPOSIT", 8, D("5.005"), ts(5, 3)),
    (7, 4, "DEPOSIT", 8, D("50"), ts(6, 3, 12)),
    (8, 5, "Deposit", 8, D("20"), ts(6, 5, 9)),
]


def trade(tid, uid, when):
    return (tid, uid, 1, "BTC/USDT", "BUY", D("1"), D("1"), D("1"), D("0.001"), when)


TRADES = [
    trade(1, 1, ts(5, 9, 10)), trade(2, 1, ts(5, 12)), trade(3, 2, ts(5, 20)),
    trade(4, 4, ts(6, 3, 11)), trade(5, 5, ts(6, 5, 9)), trade(6, 9, ts(5, 2)),
    trade(7, None, ts(5, 2)),
]

LOGINS = [
    (1, 1, ts(5, 9, 8), "web"), (1, 1, ts(5, 9, 8), "web"), (2, 1, ts(5, 9, 9), " Web"),
    (3, 2, ts(5, 9, 10), "iOS"), (4, 3, ts(5, 9, 11), None), (5, 1, ts(5, 12), "android"),
]


def frames(spark):
    return (spark.createDataFrame(USERS, SCHEMAS["dim_user"]),
            spark.createDataFrame(CASH, SCHEMAS["fact_deposit_withdraw"]),
            spark.createDataFrame(TRADES, SCHEMAS["fact_trade"]),
            spark.createDataFrame(LOGINS, SCHEMAS["fact_login"]))


def test_net_flow_keeps_reversals_apart(spark):
    _, c, _, _ = frames(spark)
    got = [tuple(r) for r in cash.withdrawal_net_flow(c).collect()]
    assert got == [
        (dt.date(2026, 5, 2), 1, D("100.00"), 1, D("30.00"), 2, D("-30.00"), D("40.00")),
        (dt.date(2026, 5, 3), 1, D("5.01"), 0, D("0.00"), 0, D("0.00"), D("5.01")),
        (dt.date(2026, 6, 3), 1, D("50.00"), 0, D("0.00"), 0, D("0.00"), D("50.00")),
        (dt.date(2026, 6, 5), 1, D("20.00"), 0, D("0.00"), 0, D("0.00"), D("20.00")),
    ]


def test_deposit_to_first_trade_by_signup_month(spark):
    u, c, t, _ = frames(spark)
    got = [r.asDict() for r in cash.deposit_to_first_trade(u, c, t).collect()]
    assert got == [
        {"cohort_month": "2026-05", "users": 2, "deposited": 1, "traded": 2, "deposit_then_trade": 1,
         "avg_days_to_trade": D("7.00"), "within_1d": 0, "within_7d": 1, "within_30d": 1,
         "trade_before_deposit": 1},
        {"cohort_month": "2026-06", "users": 3, "deposited": 2, "traded": 2, "deposit_then_trade": 1,
         "avg_days_to_trade": D("0.00"), "within_1d": 1, "within_7d": 1, "within_30d": 1,
         "trade_before_deposit": 1},
    ]


def test_login_activity_per_device(spark):
    _, _, t, lg = frames(spark)
    got = [tuple(r) for r in kpis.login_activity(lg, t).collect()]
    may9, may12 = dt.date(2026, 5, 9), dt.date(2026, 5, 12)
    assert got == [
        (may9, "ios", 1, 1, 0, D("0.0"), 1),
        (may9, "web", 2, 1, 1, D("100.0"), 1),
        (may9, None, 1, 1, 0, D("0.0"), 1),
        (may12, "android", 1, 1, 1, D("100.0"), 1),
    ]
