"""Referral roots against a direct walk of the links, with chains, cycles and dangling referrers."""

from __future__ import annotations

from ledgerlens.operators.referral import referral_chain_roots


def brute(users):
    ids = {u for u, _ in users}
    parent = {u: r for u, r in users if r is not None and r != u and r in ids}
    out = {}
    for u in ids:
        seen, cur, d = set(), u, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, d = parent[cur], d + 1
        out[u] = (None, None) if cur in parent else (cur, d)
    return out


def test_chains_and_cycles(spark):
    # made-up accounts: a chain of 40, a 3-cycle with a tail, a self link and a dangling referrer
    users = [(1, None)] + [(i, i - 1) for i in range(2, 41)]
    users += [(100, 101), (101, 102), (102, 100), (103, 100), (200, 200), (300, 999)]
    df = spark.createDataFrame(users, "user_id long, referrer_id long")
    got = {r.user_id: (r.root_id, r.depth) for r in referral_chain_roots(df).collect()}
    assert got == brute(users)
    assert got[40] == (1, 39) and got[103] == (None, None) and got[200] == (200, 0)
