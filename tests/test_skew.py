"""When the account table is too large to broadcast, the detail layer's joins are
shuffle joins, and adaptive execution splits the partitions that the heavy
account and the most traded asset make too large; the rows stay the same."""

from __future__ import annotations

from contextlib import contextmanager

from ledgerlens.operators.levels import fees_by_tier_in_force
from ledgerlens.operators.market import fee_rate_table
from ledgerlens.sources.ingest import classify_trades
from ledgerlens.sources.tables import SourceTables

NO_BROADCAST_SMALL_SPLITS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_account_joins_of_ingest_and_tiers_split_the_heavy_account(spark, sf001):
    t = SourceTables(spark, sf001)
    jobs = [lambda: classify_trades(t.trades, t.users, t.assets),
            lambda: fees_by_tier_in_force(t.trades, t.users, t.user_history, fee_rate_table(spark))]
    for job in jobs:
        want = sorted(map(str, job().collect()))
        with settings(spark, NO_BROADCAST_SMALL_SPLITS):
            df = job()
            got = sorted(map(str, df.collect()))
            plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan, plan[:3000]
        assert got == want
