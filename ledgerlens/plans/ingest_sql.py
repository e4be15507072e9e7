"""Reference SQL (DuckDB dialect) for the clean tables of :mod:`ledgerlens.plans.ingest`
and :mod:`ledgerlens.plans.streams`."""

from __future__ import annotations

from ledgerlens.plans.analytics_sql import LATEST_ORDERS
from ledgerlens.plans.warehouse_sql import DWS_USER_DAILY_SQL

TRADE_LANDING_INGEST_SQL = """
SELECT trade_id, user_id, base_asset_id, symbol, upper(trim(side)) AS side, price, qty, amount, fee, ts
FROM (SELECT DISTINCT * FROM fact_trade) t
WHERE user_id IN (SELECT user_id FROM dim_user)
  AND base_asset_id IN (SELECT asset_id FROM dim_asset)
  AND upper(trim(side)) IN ('BUY', 'SELL')
  AND amount > 0
"""

USER_DIMENSION_LOAD_SQL = """
SELECT user_id, reg_time, upper(trim(country)) AS country, CAST(coalesce(kyc_level, 0) AS TINYINT) AS kyc_level,
       lower(trim(reg_channel)) AS reg_channel, referrer_id, vip_level
FROM dim_user
"""

ASSET_DIMENSION_LOAD_SQL = """
SELECT asset_id, symbol, asset_name, lower(trim(category)) AS category, list_price FROM dim_asset
"""

CASH_MOVEMENT_INGEST_SQL = """
SELECT id, user_id, upper(trim(direction)) AS direction, asset_id, amount_usd, ts
FROM (SELECT DISTINCT * FROM fact_deposit_withdraw) c
WHERE upper(trim(direction)) IN ('DEPOSIT', 'WITHDRAW')
  AND user_id IN (SELECT user_id FROM dim_user)
  AND amount_usd > 0
"""

LOGIN_INGEST_SQL = """
SELECT id, user_id, login_ts, lower(trim(device)) AS device
FROM (SELECT DISTINCT * FROM fact_login) l
WHERE user_id IN (SELECT user_id FROM dim_user)
"""

KLINE_INGEST_SQL = """
SELECT id, asset_id, kline_date, open, high, low, close, volume,
       coalesce(low <= least(open, close) AND greatest(open, close) <= high AND low > 0 AND volume >= 0,
                false) AS valid
FROM fact_kline
QUALIFY row_number() OVER (PARTITION BY asset_id, kline_date ORDER BY id DESC) = 1
"""

ORDER_LOG_UPSERT_SQL = f"""
SELECT order_id, user_id, base_asset_id, upper(trim(side)) AS side, price, qty,
       upper(trim(status)) AS status, create_ts, update_ts
FROM {LATEST_ORDERS} o
"""

STREAM_TRADE_DEDUP_SINK_SQL = """
SELECT DISTINCT trade_id, user_id, base_asset_id, symbol, side, price, qty, amount, fee, ts FROM fact_trade
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(ts AS DATE) AS trade_date, count(*) AS trades, count(DISTINCT user_id) AS active_users,
       sum(amount) AS gmv, sum(fee) AS fee
FROM (SELECT DISTINCT * FROM fact_trade) t GROUP BY 1
"""

STREAM_ORDER_STATUS_MIX_SQL = f"""
SELECT upper(trim(status)) AS status, count(*) AS cnt FROM {LATEST_ORDERS} o GROUP BY 1
"""

INCREMENTAL_USER_DAILY_MERGE_SQL = DWS_USER_DAILY_SQL
