"""The churn forecast looks at nothing from its date on, and learns from what came true."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import churn as C
from ledgerlens.plans.churn import forecast_churn
from ledgerlens.sources.tables import SourceTables

from fixture import Fixture


def test_active_accounts_and_outcome_by_hand(spark):
    f = Fixture(spark)
    day, later = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    known = C.active_accounts(f.users, f.trades, f.logins, f.cash, day)
    got = {r.user_id: (r.trades, r.days_since_last_trade, r.churned) for r in C.stopped_trading(known, f.trades, day, later).collect()}
    # Account 1 traded on May 2 and 8 and again in June, account 2 last on May 31, account 5 on May 9.
    assert got == {1: (3, 24, 0), 2: (2, 1, 1), 5: (1, 23, 1)}


class OnlyBefore(SourceTables):
    """The tables without the facts from ``day`` on."""

    def __init__(self, spark, source_dir, day):
        super().__init__(spark, source_dir)
        for name, time in (("trades", "ts"), ("logins", "login_ts"), ("cash", "ts")):
            setattr(self, name, getattr(self, name).where(F.col(time) < F.lit(day).cast("timestamp_ntz")))


def test_later_facts_change_nothing_and_stoppers_score_higher(spark, sf001, scratch):
    as_of = "2026-05-01"
    whole = SourceTables(spark, sf001)
    got = forecast_churn(spark, whole, as_of, f"{scratch}/a").collect()
    cut = forecast_churn(spark, OnlyBefore(spark, sf001, as_of), as_of, f"{scratch}/b").collect()
    figures = {r.user_id: (r.last_trade_date, r.fee) for r in got}
    assert figures == {r.user_id: (r.last_trade_date, r.fee) for r in cut} and len(figures) == len(got) > 100
    day = dt.date.fromisoformat(as_of)
    assert all(0 <= r.probability <= 1 and 1 <= (day - r.last_trade_date).days <= 30 for r in got)
    traded = {r.user_id for r in whole.trades.where(F.col("ts").between(dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 30, 23, 59, 59)))
              .select("user_id").distinct().collect()}
    mean = {stays: [r.probability for r in got if (r.user_id in traded) == stays] for stays in (True, False)}
    assert sum(mean[False]) / len(mean[False]) > sum(mean[True]) / len(mean[True])
    assert spark.read.parquet(f"{scratch}/a/auc").first().auc > 0.5
