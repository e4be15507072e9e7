"""Large fills are priced exactly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.market import price_order_fills
from ledgerlens.schemas import SCHEMAS


def test_a_fill_of_many_units_keeps_every_digit(spark):
    at = dt.datetime(2026, 1, 5, 12)
    order = (1, 7, 1, "BUY", Decimal("0.00012345"), Decimal("200000000001.50000001"), "FILLED", at, at)
    orders = spark.createDataFrame([order], SCHEMAS["fact_order"])
    klines = spark.createDataFrame([], SCHEMAS["fact_kline"])
    assets = spark.createDataFrame([(1, "AAA", "made up", "altcoin", Decimal(1))], SCHEMAS["dim_asset"])
    users = spark.createDataFrame([(7, at, "DE", 1, "organic", None, 0)], SCHEMAS["dim_user"])
    got = price_order_fills(orders, klines, assets, users).first()
    assert got.amount == Decimal("24690000.00018518")  # 0.00012345 x 200000000001.50000001
