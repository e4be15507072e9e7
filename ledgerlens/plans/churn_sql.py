"""Reference SQL (DuckDB dialect) for the deterministic churn steps in :mod:`ledgerlens.plans.churn`."""

from __future__ import annotations

from ledgerlens.plans.analytics_sql import ratio

CHURN_FEATURES_SQL = """
WITH activity AS (
  SELECT user_id, 'trade' AS kind, trade_id AS id, any_value(CAST(ts AS DATE)) AS day,
         any_value(amount) AS value, any_value(fee) AS fee FROM fact_trade GROUP BY user_id, trade_id
  UNION ALL
  SELECT user_id, 'login', id, NULL, NULL, NULL FROM fact_login GROUP BY user_id, id
  UNION ALL
  SELECT user_id, 'deposit', id, NULL, any_value(amount_usd), NULL FROM fact_deposit_withdraw
  WHERE lower(trim(direction)) = 'deposit' GROUP BY user_id, id),
per_user AS (
  SELECT user_id, map_from_entries(list((kind, row(n, value, fee, days, last)))) AS of
  FROM (SELECT user_id, kind, count(*) AS n, sum(value) AS value, sum(fee) AS fee, count(DISTINCT day) AS days,
               max(day) AS last FROM activity GROUP BY user_id, kind) k
  GROUP BY user_id)
SELECT user_id, CAST(coalesce(kyc_level, 0) AS INTEGER) AS kyc_level, CAST(vip_level AS INTEGER) AS vip_level,
       lower(trim(reg_channel)) AS reg_channel,
       CAST(DATE '2026-07-01' - CAST(reg_time AS DATE) AS INTEGER) AS account_age_days,
       coalesce(of['trade'][1], 0) AS trades, CAST(coalesce(of['trade'][2], 0) AS DECIMAL(34,8)) AS gmv,
       CAST(coalesce(of['trade'][3], 0) AS DECIMAL(30,8)) AS fee, coalesce(of['trade'][4], 0) AS active_days,
       CAST(coalesce(DATE '2026-07-01' - of['trade'][5], 999) AS INTEGER) AS days_since_last_trade,
       coalesce(of['login'][1], 0) AS logins, coalesce(of['deposit'][1], 0) AS deposit_cnt,
       CAST(coalesce(of['deposit'][2], 0) AS DECIMAL(34,8)) AS deposit_usd
FROM dim_user LEFT JOIN per_user USING (user_id)
"""

CHURN_LABEL_SQL = f"""
SELECT user_id, kyc_level, vip_level, reg_channel, account_age_days, trades, gmv, fee, active_days,
       logins, deposit_cnt, deposit_usd, CAST(days_since_last_trade > 30 AS INTEGER) AS churned
FROM ({CHURN_FEATURES_SQL}) f
"""

CHURN_RATE_SQL = f"""
SELECT count(*) AS n, {ratio("coalesce(sum(churned), 0)", "count(*)", 1, 100)} AS churn_pct
FROM ({CHURN_LABEL_SQL}) l
"""

_NUMERIC = ("kyc_level", "vip_level", "account_age_days", "trades", "gmv", "fee", "active_days",
            "logins", "deposit_cnt", "deposit_usd")

ONE_HOT_FEATURES_SQL = f"""
WITH l AS ({CHURN_LABEL_SQL}),
c AS (SELECT list(DISTINCT reg_channel ORDER BY reg_channel) AS channels FROM l WHERE reg_channel IS NOT NULL)
SELECT user_id, churned,
       list_concat([{", ".join(f"CAST({c} AS DOUBLE)" for c in _NUMERIC)}],
                   list_transform(c.channels, lambda ch: CASE WHEN ch = l.reg_channel THEN 1.0 ELSE 0.0 END::DOUBLE))
         AS features
FROM l, c
"""

STRATIFIED_SPLIT_SQL = f"""
WITH k AS (SELECT user_id, churned, md5('42:' || CAST(user_id AS VARCHAR)) AS key FROM ({CHURN_LABEL_SQL}) l),
r AS (SELECT *, row_number() OVER (PARTITION BY churned ORDER BY key, user_id) - 1 AS rn,
             count(*) OVER (PARTITION BY churned) AS n FROM k)
SELECT user_id, CAST(churned AS INTEGER) AS churned, rn < ceil(n * 0.25) AS is_test FROM r
"""

BALANCED_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({STRATIFIED_SPLIT_SQL}) s WHERE NOT is_test)
SELECT user_id, churned,
       CAST((SELECT count(*) FROM t) AS DOUBLE) / (2.0 * count(*) OVER (PARTITION BY churned)) AS weight
FROM t
"""

STANDARDIZE_SQL = f"""
WITH e AS ({ONE_HOT_FEATURES_SQL}),
s AS ({STRATIFIED_SPLIT_SQL}),
x AS (SELECT e.user_id, e.churned, s.is_test, unnest(e.features) AS v,
             generate_subscripts(e.features, 1) AS i
      FROM e JOIN s ON s.user_id = e.user_id),
m AS (SELECT i, avg(v) AS mu, stddev_pop(v) AS sd FROM x WHERE NOT is_test GROUP BY i)
SELECT x.user_id, x.churned, x.is_test,
       list((x.v - m.mu) / CASE WHEN m.sd > 0 THEN m.sd ELSE 1.0 END ORDER BY x.i) AS scaled
FROM x JOIN m ON m.i = x.i
GROUP BY x.user_id, x.churned, x.is_test
"""
