"""Trading lifetimes, visits and the adjusted A/B test on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

from ledgerlens.operators.experiment import adjusted_ab_test, assign_variant
from ledgerlens.operators.lifetime import chi_square_tail, log_rank_test, trading_lifetime
from ledgerlens.operators.sessions import activity_sessions

DAY = dt.timedelta(days=1)


def lifetimes(spark, channels):
    """Accounts whose trades span the given days; a negative number stands for one that still trades."""
    users, trades = [], []
    for channel, spans in channels.items():
        for span in spans:
            user, last = len(users) + 1, dt.datetime(2026, 1, 1) if span >= 0 else dt.datetime(2026, 6, 30)
            users.append((user, channel))
            trades += [(user, last - abs(span) * DAY), (user, last), (user, last)]
    trades += [(1, dt.datetime(2026, 8, 1)), (None, dt.datetime(2026, 1, 1)), (999, dt.datetime(2026, 1, 1))]
    return (spark.createDataFrame(trades, "user_id long, ts timestamp_ntz"),
            spark.createDataFrame(users, "user_id long, reg_channel string"))


def test_survival_by_hand(spark):
    trades, users = lifetimes(spark, {" KOL": [2, 2, 3, 5], "kol": [-3, -9], "organic": [4, -1]})
    got = {(r.channel, r.day): (r.at_risk, r.ended, round(r.survival, 12)) for r in trading_lifetime(trades, users, "2026-07-01").collect()}
    assert got == {("kol", 2): (6, 2, round(4 / 6, 12)), ("kol", 3): (4, 1, 0.5), ("kol", 5): (2, 1, 0.25), ("organic", 4): (1, 1, 0.0)}


def test_log_rank_by_hand(spark):
    # Remission times in weeks of two groups of patients, a published textbook example
    # (chi-square 16.79 with one degree of freedom).
    treated = [6, 6, 6, 7, 10, 13, 16, 22, 23, -6, -9, -10, -11, -17, -19, -20, -25, -32, -32, -34, -35]
    control = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]
    test = log_rank_test(*lifetimes(spark, {"a": treated, "b": control}), "2026-07-01").first()
    assert (test.channels, test.degrees) == (2, 1) and abs(test.chi_square - 16.793) < 0.001 and 4e-5 < test.p_value < 5e-5
    assert log_rank_test(*lifetimes(spark, {"a": treated}), "2026-07-01").first().p_value is None


def test_chi_square_tail_has_known_values():
    for x, degrees in ((3.841459, 1), (5.991465, 2), (7.814728, 3), (9.487729, 4), (11.070498, 5)):
        assert math.isclose(chi_square_tail(x, degrees), 0.05, rel_tol=1e-5)


def sessions(spark, logins, trades):
    at = dt.datetime(2026, 3, 1, 23, 0)
    a = spark.createDataFrame([(i, u, at + dt.timedelta(seconds=s)) for i, u, s in logins], "id long, user_id long, login_ts timestamp_ntz")
    b = spark.createDataFrame([(i, u, at + dt.timedelta(seconds=s), Decimal(f)) for i, u, s, f in trades],
                              "trade_id long, user_id long, ts timestamp_ntz, fee decimal(20,8)")
    return sorted(((r.user_id, int((r.started - at).total_seconds()), int((r.ended - at).total_seconds()), r.logins, r.trades, r.fee)
                   for r in activity_sessions(a, b).collect()))


def test_an_event_between_two_sessions_merges_them(spark):
    logins, trades = [(1, 5, 0), (1, 5, 0), (2, 5, 1800), (3, 5, 5401), (4, None, 9), (5, 6, 60)], [(1, 5, 5500, 2), (2, 7, 0, 3)]
    apart = sessions(spark, logins, trades)
    assert apart == [(5, 0, 1800, 2, 0, 0), (5, 5401, 5500, 1, 1, 2), (6, 60, 60, 1, 0, 0), (7, 0, 0, 0, 1, 3)]
    merged = sessions(spark, logins, trades + [(3, 5, 3601, 1)])
    assert merged[:2] == [(5, 0, 1800, 2, 0, 0), (5, 3601, 5500, 1, 2, 3)]
    assert sessions(spark, logins, trades + [(3, 5, 3600, 1), (4, 5, 3602, 1)])[0] == (5, 0, 5500, 3, 3, 4)


def test_adjusting_narrows_the_interval_around_a_known_effect(spark):
    users = spark.createDataFrame([(i, dt.datetime(2026, 1, 1)) for i in range(4000)] + [(9999, dt.datetime(2026, 6, 1))],
                                  "user_id long, reg_time timestamp_ntz")
    arms = {r.user_id: r.arm for r in assign_variant(users).collect()}
    rng = np.random.default_rng(1)
    rows, x, y = [], np.zeros(4000), np.zeros(4000)
    for i in range(3600):  # the others never traded
        habit = int(rng.gamma(2, 5000))
        x[i], y[i] = habit / 100, (habit + 500 * arms[i] + int(rng.integers(0, 400))) / 100
        rows += [(2 * i, i, dt.datetime(2026, 5, 2), Decimal(str(x[i]))), (2 * i + 1, i, dt.datetime(2026, 6, 30, 23), Decimal(str(y[i])))]
    rows += [(10_000 + i, 1, when, Decimal(1000)) for i, when in enumerate((dt.datetime(2026, 5, 1), dt.datetime(2026, 7, 1)))]
    trades = spark.createDataFrame(rows + rows[:9], "trade_id long, user_id long, ts timestamp_ntz, fee decimal(20,8)")
    got = {r.method: r for r in adjusted_ab_test(users, trades, "2026-06-01").collect()}
    arm = np.array([arms[i] for i in range(4000)])
    theta = np.cov(x, y)[0, 1] / x.var(ddof=1)
    for method, values in (("plain", y), ("adjusted", y - theta * (x - x.mean()))):
        a, b, r = values[arm == 0], values[arm == 1], got[method]
        assert (r.n1, r.n2) == (len(a), len(b)) and math.isclose(r.lift, b.mean() - a.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.std_error, math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)), rel_tol=1e-9)
    assert got["adjusted"].ci_low < 4.5 < got["adjusted"].ci_high and got["adjusted"].std_error < got["plain"].std_error / 10
    one = adjusted_ab_test(users.limit(1), trades, "2026-06-01").first()
    assert one.lift is None and one.std_error is None
