"""Ingest jobs classify every distinct key once and are stable across reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.sources import ingest
from ledgerlens.sources.tables import SourceTables


def test_trades_clean_plus_quarantine_cover_all(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    out = os.path.join(scratch, "fact_trade")
    clean = ingest.ingest_trades(spark, t.path("fact_trade"), t.users, t.assets, out)
    quarantined = spark.read.parquet(out).where("outcome = 'quarantined'")
    ids = clean.select("trade_id").union(quarantined.select("trade_id"))
    total = ids.count()
    assert total == ids.distinct().count() == t.trades.select("trade_id").distinct().count()
    assert clean.where(~F.col("side").isin("BUY", "SELL") | (F.col("amount") <= 0)).count() == 0
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    first = sorted(clean.collect())
    assert reasons <= {"null_user", "unknown_user", "unknown_asset", "invalid_side", "non_positive_amount"}
    again = ingest.ingest_trades(spark, t.path("fact_trade"), t.users, t.assets, out)
    assert sorted(again.collect()) == first
    nothing = ingest.ingest_trades(spark, t.path("fact_trade"), t.users.limit(0), t.assets, out)
    assert nothing.count() == 0
    assert spark.read.parquet(out).count() == total


def test_cash_and_logins(spark, odd_dir, scratch):
    t = SourceTables(spark, odd_dir)
    cash = ingest.ingest_cash(spark, t.path("fact_deposit_withdraw"), t.users, f"{scratch}/c")
    assert cash.where(~F.col("direction").isin("DEPOSIT", "WITHDRAW") | (F.col("amount_usd") <= 0)).count() == 0
    total = cash.count() + spark.read.parquet(f"{scratch}/c").where("outcome = 'quarantined'").count()
    assert total == t.cash.select("id").distinct().count()
    logins = ingest.ingest_logins(spark, t.path("fact_login"), t.users, f"{scratch}/l")
    assert logins.where(F.col("device") != F.lower(F.trim("device"))).count() == 0
    total = logins.count() + spark.read.parquet(f"{scratch}/l").where("outcome = 'quarantined'").count()
    assert total == t.logins.select("id").distinct().count()
