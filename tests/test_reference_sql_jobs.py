"""Churn preparation, ingest and streaming jobs against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlens.plans import churn as C
from ledgerlens.plans import churn_sql as CS
from ledgerlens.plans import ingest as I
from ledgerlens.plans import ingest_sql as IS
from ledgerlens.plans import streams as S

from compare import assert_same, duck

CASES = [
    (C.churn_features, CS.CHURN_FEATURES_SQL),
    (C.churn_label, CS.CHURN_LABEL_SQL),
    (C.churn_rate, CS.CHURN_RATE_SQL),
    (C.one_hot_features, CS.ONE_HOT_FEATURES_SQL),
    (C.stratified_split, CS.STRATIFIED_SPLIT_SQL),
    (C.balanced_weights, CS.BALANCED_WEIGHTS_SQL),
    (C.standardize, CS.STANDARDIZE_SQL),
    (I.trade_landing_ingest, IS.TRADE_LANDING_INGEST_SQL),
    (I.user_dimension_load, IS.USER_DIMENSION_LOAD_SQL),
    (I.asset_dimension_load, IS.ASSET_DIMENSION_LOAD_SQL),
    (I.cash_movement_ingest, IS.CASH_MOVEMENT_INGEST_SQL),
    (I.login_ingest, IS.LOGIN_INGEST_SQL),
    (I.kline_ingest, IS.KLINE_INGEST_SQL),
    (S.order_log_upsert, IS.ORDER_LOG_UPSERT_SQL),
    (S.stream_trade_dedup_sink, IS.STREAM_TRADE_DEDUP_SINK_SQL),
    (S.stream_daily_revenue, IS.STREAM_DAILY_REVENUE_SQL),
    (S.stream_order_status_mix, IS.STREAM_ORDER_STATUS_MIX_SQL),
    (S.incremental_user_daily_merge, IS.INCREMENTAL_USER_DAILY_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same(job(spark, source), duck(source), sql, float_tol=1e-7)
