"""Account-level, order-latency and trader-value jobs return what their reference SQL returns."""

from __future__ import annotations

import pytest

from ledgerlens.plans import analytics as A
from ledgerlens.plans import ingest as I
from ledgerlens.plans import value_sql as S

from compare import assert_same, duck

CASES = [
    (I.account_history_load, S.ACCOUNT_HISTORY_SQL),
    (A.order_fill_latency, S.ORDER_FILL_LATENCY_SQL),
    (A.fees_by_tier_in_force, S.FEES_BY_TIER_IN_FORCE_SQL),
    (A.vip_tier_migration, S.VIP_TIER_MIGRATION_SQL),
    (A.channel_cohort_value, S.CHANNEL_COHORT_VALUE_SQL),
    (A.trader_pnl, S.TRADER_PNL_SQL),
    (A.pass_through_withdrawals, S.PASS_THROUGH_WITHDRAWALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source), sql)
