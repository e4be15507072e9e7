"""Reference SQL (DuckDB dialect) for the warehouse jobs in :mod:`ledgerlens.plans.warehouse`."""

from __future__ import annotations

from ledgerlens.plans.analytics_sql import money, ratio, rfm_sql

ODS_TRADE_SQL = """
SELECT trade_id, user_id, base_asset_id, symbol, side, price, qty, amount, fee, ts FROM fact_trade
"""

DWD_TRADE_DETAIL_SQL = """
SELECT t.trade_id, t.user_id, t.base_asset_id, a.symbol AS asset_symbol, a.category AS asset_category,
       upper(trim(t.side)) AS side, t.price, t.qty, t.amount, t.fee, t.ts,
       CAST(t.ts AS DATE) AS trade_date, CAST(hour(t.ts) AS INTEGER) AS trade_hour,
       u.reg_channel, u.vip_level, u.country
FROM (SELECT DISTINCT * FROM fact_trade) t
JOIN dim_asset a ON a.asset_id = t.base_asset_id
JOIN dim_user u ON u.user_id = t.user_id
WHERE t.amount > 0
"""

DWS_USER_DAILY_SQL = f"""
SELECT user_id, trade_date, count(*) AS trade_cnt, sum(amount) AS gmv, CAST(sum(fee) AS DECIMAL(30,8)) AS fee,
       CAST(sum(CASE WHEN side = 'BUY' THEN amount ELSE 0 END) AS DECIMAL(34,8)) AS buy_amount,
       CAST(sum(CASE WHEN side = 'SELL' THEN amount ELSE 0 END) AS DECIMAL(34,8)) AS sell_amount,
       count(DISTINCT base_asset_id) AS asset_variety
FROM ({DWD_TRADE_DETAIL_SQL}) d
GROUP BY user_id, trade_date
"""

ADS_REVENUE_DAILY_SQL = f"""
SELECT trade_date, count(*) AS dau, CAST(sum(trade_cnt) AS BIGINT) AS trades,
       {money("sum(gmv)")} AS gmv, {money("sum(fee)")} AS fee_revenue,
       {ratio("sum(fee)", "count(*)", 4)} AS arpu_fee
FROM ({DWS_USER_DAILY_SQL}) s
GROUP BY trade_date ORDER BY trade_date
"""

_RFM_FROM_SUMMARY = f"""
SELECT user_id, CAST(date_diff('day', max(trade_date), DATE '2026-07-01') AS INTEGER) AS recency,
       CAST(sum(trade_cnt) AS BIGINT) AS frequency, CAST(sum(fee) AS DECIMAL(30,8)) AS monetary
FROM ({DWS_USER_DAILY_SQL}) s GROUP BY user_id
"""

ADS_USER_RFM_SQL = rfm_sql(_RFM_FROM_SUMMARY)

FEE_RECONCILIATION_SQL = f"""
WITH d AS (SELECT trade_date, CAST(sum(fee) AS DECIMAL(30,8)) AS fee_detail,
                  CAST(sum(amount) AS DECIMAL(34,8)) AS gmv_detail
           FROM ({DWD_TRADE_DETAIL_SQL}) x GROUP BY trade_date),
s AS (SELECT trade_date, CAST(sum(fee) AS DECIMAL(30,8)) AS fee_summary,
             CAST(sum(buy_amount + sell_amount) AS DECIMAL(34,8)) AS buy_plus_sell
      FROM ({DWS_USER_DAILY_SQL}) y GROUP BY trade_date),
m AS (SELECT trade_date, fee_revenue AS fee_mart FROM ({ADS_REVENUE_DAILY_SQL}) z)
SELECT coalesce(d.trade_date, s.trade_date, m.trade_date) AS trade_date,
       fee_detail, fee_summary, fee_mart, gmv_detail, buy_plus_sell,
       coalesce(fee_detail = fee_summary AND {money("fee_detail")} = fee_mart
                AND buy_plus_sell = gmv_detail, false) AS agrees
FROM d FULL JOIN s ON s.trade_date = d.trade_date
FULL JOIN m ON m.trade_date = coalesce(d.trade_date, s.trade_date)
"""

QUALITY_REPORT_SQL = f"""
WITH dwd AS ({DWD_TRADE_DETAIL_SQL}), rfm AS ({ADS_USER_RFM_SQL}), rev AS ({ADS_REVENUE_DAILY_SQL}),
r AS (
  SELECT 'dwd_trade_detail' AS table_name, 'trade_id' AS column_name, 'unique' AS rule,
         (SELECT count(*) FROM (SELECT trade_id FROM dwd WHERE trade_id IS NOT NULL
                                GROUP BY trade_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dwd_trade_detail', 'trade_id', 'not_null', (SELECT count(*) FROM dwd WHERE trade_id IS NULL)
  UNION ALL SELECT 'dwd_trade_detail', 'user_id', 'not_null', (SELECT count(*) FROM dwd WHERE user_id IS NULL)
  UNION ALL SELECT 'dwd_trade_detail', 'amount', 'range', (SELECT count(*) FROM dwd WHERE amount <= 0)
  UNION ALL SELECT 'ads_user_rfm', 'user_id', 'unique',
         (SELECT count(*) FROM (SELECT user_id FROM rfm WHERE user_id IS NOT NULL
                                GROUP BY user_id HAVING count(*) > 1))
  UNION ALL SELECT 'ads_user_rfm', 'user_id', 'not_null', (SELECT count(*) FROM rfm WHERE user_id IS NULL)
  UNION ALL SELECT 'ads_user_rfm', 'segment', 'accepted_values',
         (SELECT count(DISTINCT segment) FROM rfm WHERE segment IS NOT NULL AND segment NOT IN
          ('core_whale', 'new_potential', 'high_value_at_risk', 'lapsed', 'regular'))
  UNION ALL SELECT 'ads_revenue_daily', 'trade_date', 'unique',
         (SELECT count(*) FROM (SELECT trade_date FROM rev WHERE trade_date IS NOT NULL
                                GROUP BY trade_date HAVING count(*) > 1))
  UNION ALL SELECT 'ads_revenue_daily', 'trade_date', 'not_null',
         (SELECT count(*) FROM rev WHERE trade_date IS NULL))
SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""
