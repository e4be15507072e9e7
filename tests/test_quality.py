"""Each quality rule reports the rows it should, and passes clean input."""

from __future__ import annotations

from decimal import Decimal as D

from ledgerlens.operators import quality
from ledgerlens.schemas import SCHEMAS

from fixture import TRADES, ts


def test_checks_find_planted_faults(spark):
    bad = list(TRADES) + [TRADES[0], (11, None, 1, "BTC/USDT", "BUY", D("1"), D("1"), D("1"), D("0.001"), ts(5, 5))]
    trades = spark.createDataFrame(bad, SCHEMAS["fact_trade"])
    assert [(r.trade_id, r.cnt) for r in quality.check_unique(trades, ["trade_id"]).collect()] == [(1, 2)]
    assert [r.trade_id for r in quality.check_not_null(trades, "user_id").collect()] == [11]
    assert [r.trade_id for r in quality.check_range(trades, "amount", 0, min_inclusive=False).collect()] == [10]
    segs = spark.createDataFrame([("core_whale",), ("vip",), ("vip",), (None,)], "segment string")
    got = quality.check_accepted_values(segs, "segment", ["core_whale", "regular"]).collect()
    assert [(r.segment, r.cnt) for r in got] == [("vip", 2)]


def test_audit_counts_every_rule(spark, odd_dir):
    from ledgerlens.plans.analytics import source_constraint_audit
    rows = source_constraint_audit(spark, odd_dir).collect()
    keys = {(r.table_name, r.column_name, r.rule) for r in rows}
    assert len(keys) == len(rows)
    assert ("fact_kline", "asset_id,kline_date", "unique") in keys
    assert ("dim_user", "referrer_id", "not_null") not in keys
    by = {(r.table_name, r.column_name, r.rule): r for r in rows}
    assert by[("fact_trade", "trade_id", "primary_key")].failures > 0
    assert by[("dim_user", "country", "max_length")].failures > 0
