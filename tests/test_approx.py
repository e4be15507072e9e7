"""Approximate counts and quantiles stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import approx, kpis
from ledgerlens.sources.tables import SourceTables


def test_active_user_estimates(spark, sf001):
    t = SourceTables(spark, sf001)
    exact = {r.d: r.dau for r in kpis.daily_active_users(t.trades).collect()}
    est = {r.d: r.dau_estimate for r in approx.approx_daily_active_users(t.trades).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact_m = {r.ym: r.mau for r in kpis.monthly_active_users(t.trades).collect()}
    est_m = {r.ym: r.mau_estimate for r in approx.approx_monthly_active_users(t.trades).collect()}
    assert exact_m.keys() == est_m.keys()
    assert all(abs(est_m[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)
