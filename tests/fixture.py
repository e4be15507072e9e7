"""A small hand-made exchange: six accounts and ten trades chosen to hit the edge
cases of retention, RFM, the funnel and the warehouse layers. All dates are in 2026
and the observation date is 2026-07-01. The accounts and trades are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from ledgerlens.schemas import SCHEMAS


def ts(month: int, day: int, h: int = 0, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, h, m, s)


USERS = [
    (1, ts(5, 1, 23, 30), "US", 1, "organic", None, 5),
    (2, ts(5, 1, 8, 0), "SG", 1, "referral", 1, 0),
    (3, ts(5, 2, 10, 0), "JP", 0, "kol", None, 0),
    (4, ts(6, 20, 9, 0), "KR", 0, "kol", None, 0),
    (5, ts(5, 2, 11, 0), "GB", 2, "organic", None, 1),
    (6, ts(6, 20, 12, 0), "DE", None, "ads_google", None, 2),
]

ASSETS = [
    (1, "BTC", "Bitcoin", "major", D("42000")),
    (2, "ETH", "Ethereum", "major", D("2300")),
    (4, "SOL", "Solana", "altcoin", D("98")),
    (8, "USDT", "Tether", "stablecoin", D("1")),
]


def _trade(tid, uid, asset, side, price, qty, amount, fee, when):
    sym = {1: "BTC", 2: "ETH", 4: "SOL"}[asset]
    return (tid, uid, asset, f"{sym}/USDT", side, D(price), D(qty), D(amount), D(fee), when)


TRADES = [
    _trade(1, 1, 1, "BUY", "40000", "0.5", "20000", "6", ts(5, 2, 0, 10)),
    _trade(2, 1, 2, "SELL", "2000", "5", "10000", "3", ts(5, 2, 15, 0)),
    _trade(3, 1, 1, "SELL", "50000", "0.2", "10000", "3", ts(5, 8, 9, 0)),
    _trade(4, 1, 1, "BUY", "50000", "1", "50000", "15", ts(6, 30, 23, 59, 59)),
    _trade(5, 2, 2, "BUY", "2000", "4", "8000", "8", ts(5, 1, 9, 0)),
    _trade(6, 2, 2, "SELL", "2500", "2", "5000", "5", ts(5, 31, 12, 0)),
    _trade(7, 3, 4, "BUY", "100", "1", "100", "0.10", ts(6, 1, 12, 0)),
    _trade(8, 5, 4, "BUY", "100", "2", "200", "0.18", ts(5, 9, 12, 0)),
    _trade(9, 4, 1, "BUY", "50000", "0.01", "500", "0.50", ts(7, 1, 10, 0)),
    _trade(10, 4, 1, "SELL", "50000", "0", "0", "0", ts(6, 21, 10, 0)),
]

CASH = [
    (1, 1, "DEPOSIT", 8, D("1000"), ts(5, 2)),
    (2, 1, "DEPOSIT", 8, D("500"), ts(5, 3)),
    (3, 1, "WITHDRAW", 8, D("200"), ts(5, 4)),
    (4, 2, "DEPOSIT", 8, D("300"), ts(5, 1, 10)),
    (5, 3, "WITHDRAW", 8, D("50"), ts(5, 3)),
    (6, 6, "DEPOSIT", 8, D("100"), ts(6, 21)),
]

LOGINS = [
    (1, 1, ts(5, 2), "web"), (2, 1, ts(5, 3), "ios"), (3, 1, ts(5, 4), "web"),
    (4, 2, ts(5, 2), "android"), (5, 6, ts(6, 21), "web"),
]


class Fixture:
    def __init__(self, spark: SparkSession):
        self.users = spark.createDataFrame(USERS, SCHEMAS["dim_user"])
        self.assets = spark.createDataFrame(ASSETS, SCHEMAS["dim_asset"])
        self.trades = spark.createDataFrame(TRADES, SCHEMAS["fact_trade"])
        self.cash = spark.createDataFrame(CASH, SCHEMAS["fact_deposit_withdraw"])
        self.logins = spark.createDataFrame(LOGINS, SCHEMAS["fact_login"])
