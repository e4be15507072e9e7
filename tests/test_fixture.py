"""Hand-computed results on the small fixture, and the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from ledgerlens.operators import (churn, experiment, funnel, kpis, market, retention, revenue,
                                  risk)
from ledgerlens.schemas import SCHEMAS

from fixture import Fixture, ts


@pytest.fixture(scope="module")
def fx(spark):
    return Fixture(spark)


def by_key(rows, key="user_id"):
    return {r[key]: r for r in rows}


def test_overview(fx):
    r = kpis.overview_kpis(fx.users, fx.trades).first()
    assert (r.total_users, r.total_trades, r.total_gmv_usdt, r.total_fee_revenue) == (
        6, 10, D("103800.00"), D("40.78"))


def test_overview_without_trades(fx):
    r = kpis.overview_kpis(fx.users, fx.trades.limit(0)).first()
    assert (r.total_trades, r.total_gmv_usdt, r.total_fee_revenue) == (0, None, None)


def test_daily_and_monthly_active(fx):
    dau = kpis.daily_active_users(fx.trades).collect()
    assert len(dau) == 9 and all(r.dau == 1 for r in dau)
    s = kpis.dau_summary(kpis.daily_active_users(fx.trades)).first()
    assert (s.avg_dau, s.peak_dau) == (1, 1)
    mau = {r.ym: (r.mau, r.gmv_per_user) for r in kpis.monthly_active_users(fx.trades).collect()}
    assert mau == {"2026-05": (3, D("17733.33")), "2026-06": (3, D("16700.00")),
                   "2026-07": (1, D("500.00"))}


def test_funnel_stages_are_independent(fx):
    f = funnel.conversion_funnel(fx.users, fx.cash, fx.trades).first()
    assert (f.registered, f.deposited, f.traded, f.repeat_traded) == (6, 3, 5, 3)
    assert (f.pct_deposit, f.pct_trade, f.pct_repeat) == (D("50.0"), D("83.3"), D("50.0"))
    steps = funnel.funnel_steps(funnel.conversion_funnel(fx.users, fx.cash, fx.trades)).collect()
    assert [(s.step_no, s.users, s.pct_of_first) for s in steps] == [
        (1, 6, D("100.0")), (2, 3, D("50.0")), (3, 5, D("83.3")), (4, 3, D("50.0"))]


def test_cohorts_count_calendar_days(fx):
    rows = {r.cohort_day: (r.cohort_size, r.d1, r.d7, r.d30)
            for r in retention.cohort_retention(fx.users, fx.trades).collect()}
    assert rows == {dt.date(2026, 5, 1): (2, 1, 1, 1), dt.date(2026, 5, 2): (2, 0, 1, 1),
                    dt.date(2026, 6, 20): (2, 1, 0, 0)}


def test_retention_curve_divides_by_all_users(fx):
    rows = {r.day_n: (r.cnt, r.rate) for r in retention.retention_curve(fx.users, fx.trades).collect()}
    assert {k: v[0] for k, v in rows.items()} == {0: 1, 1: 2, 7: 2, 11: 1}
    assert math.isclose(rows[7][1], 100 * 2 / 6)


def test_retained_flag(fx):
    flags = {r.user_id: r.d7 for r in retention.retained_flag(fx.users, fx.trades, 7).collect()}
    assert flags == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0}


def test_revenue_by_asset_and_top(fx):
    rows = {r.symbol: (r.trades, r.fee, r.fee_pct) for r in revenue.revenue_by_asset(fx.trades, fx.assets).collect()}
    assert rows == {"BTC": (5, D("24.50"), D("60.1")), "ETH": (3, D("16.00"), D("39.2")),
                    "SOL": (2, D("0.28"), D("0.7"))}
    top = revenue.top_fee_asset(fx.trades, fx.assets).first()
    assert (top.symbol, top.fee, top.fee_pct) == ("BTC", D("25"), D("60.1"))


def test_revenue_by_vip_null_against_zero(fx):
    rows = by_key(revenue.revenue_by_vip(fx.users, fx.trades).collect(), "vip_level")
    assert (rows[0].users, rows[0].trades, rows[0].fee, rows[0].avg_fee_per_trade) == (3, 5, D("13.60"), D("2.7200"))
    assert (rows[2].users, rows[2].trades, rows[2].gmv, rows[2].fee, rows[2].avg_fee_per_trade) == (
        1, 0, None, None, None)


def test_channel_roi(fx):
    rows = {r.channel: r.fee_per_user for r in revenue.channel_roi(fx.users, fx.trades).collect()}
    assert rows == {"organic": D("13.59"), "referral": D("13.00"), "kol": D("0.30"), "ads_google": D("0.00")}


def test_churn_features_and_label(fx):
    feats = churn.churn_features(fx.users, fx.trades, fx.logins, fx.cash, "2026-07-01")
    ages = {r.user_id: r.account_age_days for r in feats.collect()}
    assert ages == {1: 61, 2: 61, 3: 60, 4: 11, 5: 60, 6: 11}
    labels = {r.user_id: r.churned for r in churn.churn_label(feats, 30).collect()}
    assert {u for u, c in labels.items() if c} == {2, 5, 6}
    f6 = by_key(feats.collect())[6]
    assert (f6.kyc_level, f6.trades, f6.days_since_last_trade, f6.deposit_cnt) == (0, 0, 999, 1)


def test_outliers_use_population_deviation(spark):
    rows = [(i, i, 1, "BTC/USDT", "BUY", D("1"), D("1"), D("100"), D("0.1"), ts(5, 1)) for i in range(10)]
    rows.append((10, 10, 1, "BTC/USDT", "BUY", D("1"), D("1"), D("1200"), D("0.1"), ts(5, 1)))
    trades = spark.createDataFrame(rows, SCHEMAS["fact_trade"])
    out = risk.gmv_outliers(trades).collect()
    assert [(r.user_id, r.z_score) for r in out] == [(10, 3.16)]
    flat = spark.createDataFrame(rows[:10], SCHEMAS["fact_trade"])
    assert risk.gmv_outliers(flat).count() == 0


def test_variant_hash(spark):
    users = spark.createDataFrame([(0,), (1,), (2,)], "user_id bigint")
    out = [(r.hash, r.arm) for r in experiment.assign_variant(users, "ab7:", 2).orderBy("user_id").collect()]
    assert out == [(2464922380, 0), (3047337579, 1), (3316288303, 1)]


def test_two_proportion_ztest(spark):
    rows = [(0, 1 if i < 100 else 0) for i in range(1000)] + [(1, 1 if i < 130 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "arm int, d7 int")
    r = experiment.two_proportion_ztest(df).first()
    assert (r.n1, r.n2, r.lift, r.z, r.p_value, r.significant) == (1000, 1000, 3.0, 2.1, 0.0355, True)
    pooled = 230 / 2000
    z = (0.13 - 0.10) / math.sqrt(pooled * (1 - pooled) * (2 / 1000))
    exact = math.erfc(abs(z) / math.sqrt(2))
    raw = experiment.two_proportion_ztest(df).select("p_value").first()[0]
    assert abs(raw - round(exact, 4)) < 1e-9


def test_ztest_empty_arm(spark):
    df = spark.createDataFrame([(0, 1), (0, 0)], "arm int, d7 int")
    r = experiment.two_proportion_ztest(df).first()
    assert (r.n2, r.p2, r.z, r.p_value, r.significant) == (0, None, None, None, None)


def test_date_dimension_iso_week(spark):
    d = market.date_dimension(spark, "2025-07-01", "2026-07-01")
    assert d.count() == 366
    r = d.where("date_id = DATE'2025-12-29'").first()
    assert (r.year, r.week, r.is_weekend) == (2025, 1, 0)
    assert d.where("date_id = DATE'2025-12-28'").first().is_weekend == 1
