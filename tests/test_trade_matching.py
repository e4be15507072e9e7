"""Realised profit and the wash-trade screen against plain loops over made-up trades."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict, deque
from decimal import Decimal

import numpy as np
import pytest
from ledgerlens.operators.referral import referral_trees
from ledgerlens.operators.risk import wash_trades

SCHEMA = ("trade_id long, user_id long, base_asset_id int, side string, qty decimal(24,8), amount decimal(24,8), "
          "fee decimal(20,8), ts timestamp_ntz")
START = dt.datetime(2026, 1, 1)


def made_up_trades(n=900, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        user = [7, 7, 7, 7, 8, 9, None][rng.integers(7)]
        qty = Decimal(int(rng.integers(0, 30)) * int(rng.integers(1, 10**8))) / 10**8
        rows.append((i, user, int(rng.integers(1, 3)), ["BUY", "SELL", "buy", " Sell "][rng.integers(4)], qty,
                     qty * 3, round(qty / 100, 8), START + dt.timedelta(seconds=int(rng.integers(0, 40_000)) // 20 * 20)))
    return rows + rows[:30]


def first_in_first_out(rows):
    held, out = defaultdict(deque), {}
    for i, user, asset, side, qty, amount, fee, ts in sorted(set(rows), key=lambda r: (r[7], r[0])):
        if user is None or qty <= 0:
            continue
        if side.strip().upper() == "BUY":
            held[user, asset].append([qty, (amount + fee) / qty])
            continue
        left, cost = qty, Decimal(0)
        while left and held[user, asset]:
            lot = held[user, asset][0]
            used = min(left, lot[0])
            cost, left, lot[0] = cost + used * lot[1], left - used, lot[0] - used
            if not lot[0]:
                held[user, asset].popleft()
        out[i] = (qty, qty - left, float((amount - fee) * (qty - left) / qty), float(cost))
    return out


def test_wash_trades_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    users = [(1, None), (2, 1), (3, 2), (4, None), (5, 6), (6, 5), (7, 5)]
    tree = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5}
    # Quantities and times lie close to the limits, so partners fall on both sides of cell edges.
    rows = [(i, int(rng.integers(1, 10)), int(rng.integers(1, 3)), ["BUY", "sell "][rng.integers(2)],
             Decimal(int(rng.integers(0, 4) * 1000 + rng.integers(0, 22))) / 10, Decimal(1), Decimal(0),
             START + dt.timedelta(seconds=int(rng.integers(0, 1500)), microseconds=int(rng.integers(0, 3)) * 400_000))
            for i in range(1200)]
    kept = [r for r in rows if r[1] in tree and r[4] > 0]
    want = {(b[0], s[0]) for b in kept if b[3] == "BUY" for s in kept if s[3] != "BUY" and b[2] == s[2] and tree[b[1]] == tree[s[1]]
            and abs(b[7] - s[7]) <= dt.timedelta(seconds=60) and 100 * abs(b[4] - s[4]) <= max(b[4], s[4])}
    trees = referral_trees(spark.createDataFrame(users, "user_id long, referrer_id long"))
    got = [(r.buy_id, r.sell_id) for r in wash_trades(spark.createDataFrame(rows + rows[:50], SCHEMA), trees).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 400
