"""The daily-bar audit on hand-made bars (made up for the test): a restatement that
breaks a bar, one that repairs it, a gap between bars and a zero low."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerlens.operators import market
from ledgerlens.schemas import SCHEMAS


def bar(i, asset, day, o, h, lo, c, v="1"):
    return (i, asset, dt.date(2026, 5, day), D(o), D(h), D(lo), D(c), D(v))


BARS = [
    bar(10, 1, 1, "10", "12", "9", "11"),
    bar(11, 1, 1, "10", "9.5", "9", "11"),
    bar(12, 1, 3, "11", "12", "10", "11"),
    bar(20, 2, 1, "1", "2", "0", "1"),
    bar(30, 3, 2, "5", "4", "3", "4"),
    bar(31, 3, 2, "5", "6", "3", "4"),
]


def test_bar_quality_audit(spark):
    got = [tuple(r) for r in market.bar_quality_audit(
        spark.createDataFrame(BARS, SCHEMAS["fact_kline"])).collect()]
    d = lambda day: dt.date(2026, 5, day)
    assert got == [
        (1, d(1), d(3), 3, 2, 1, 1, 1),
        (2, d(1), d(1), 1, 1, 0, 0, 1),
        (3, d(2), d(2), 2, 1, 0, 1, 0),
    ]
