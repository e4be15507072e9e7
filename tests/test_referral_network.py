"""Networks of inviters against a direct walk of the links, on made-up accounts."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ledgerlens.operators.referral import referral_network_value, referral_trees


def brute(users, fees):
    ids = {u for u, _ in users}
    parent = {u: r for u, r in users if r is not None and r != u and r in ids}
    network = defaultdict(set)
    for u in parent:
        at = parent[u]
        while at not in network or u not in network[at]:
            network[at].add(u)
            if at not in parent:
                break
            at = parent[at]
    direct = defaultdict(int)
    for p in parent.values():
        direct[p] += 1
    return {p: (n, len(network[p] - {p}), sum((fees.get(u, Decimal(0)) for u in network[p] - {p}), Decimal(0)))
            for p, n in direct.items()}


def result(spark, users, trades):
    accounts = spark.createDataFrame(users, "user_id long, referrer_id long")
    rows = spark.createDataFrame([(i, u, f) for i, u, f in trades], "trade_id long, user_id long, fee decimal(20,8)")
    return {r.user_id: (r.direct, r.network, r.network_fee) for r in referral_network_value(accounts, rows).collect()}


def test_trees_cycles_and_odd_links(spark):
    # A tree, a circle of three with side branches, a pair that invited each other, a self
    # link, an unknown inviter and an account without anyone.
    users = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 4), (100, 102), (101, 100), (102, 101), (103, 101), (104, 103),
             (105, 103), (110, 111), (111, 110), (200, 200), (201, 200), (300, 999), (400, None)]
    trades = [(i, u, Decimal(12_499_999 * i) / 10**8) for i, u in enumerate([1, 2, 4, 4, 5, 6, 100, 101, 102, 104, 105, 110, 201, 300, 999, None], 1)]
    trades += trades[:6]  # repeated rows count once
    fees = defaultdict(Decimal)
    for _, u, f in set(trades):
        fees[u] += f
    want = brute(users, fees)
    got = result(spark, users, trades)
    assert got == {u: (*v[:2], v[2].quantize(Decimal("0.01"), ROUND_HALF_UP)) for u, v in want.items()}
    assert got[1][:2] == (2, 5) and got[101][:2] == (2, 5) and got[110][:2] == (1, 1) and got[200][:2] == (1, 1)
    trees = {r.user_id: (r.tree_id, r.on_cycle) for r in referral_trees(
        spark.createDataFrame(users, "user_id long, referrer_id long")).collect()}
    assert trees[6] == (1, False) and trees[105] == (100, False) and trees[102] == (100, True) and trees[300] == (300, False)


def test_a_chain_of_ten_thousand_links(spark):
    users = [(1, None)] + [(i, i - 1) for i in range(2, 10_002)]
    got = result(spark, users, [(i, i, Decimal("0.01")) for i in range(1, 10_002)])
    assert len(got) == 10_000
    assert all(v == (1, 10_001 - u, Decimal(10_001 - u) / 100) for u, v in got.items())


def test_no_accounts(spark):
    assert result(spark, [], []) == {}
