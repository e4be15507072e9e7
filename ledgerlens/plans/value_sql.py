"""Reference SQL (DuckDB) for the account-level, order-latency and trader-value jobs."""

_ENTRIES = """entries AS (
    SELECT user_id, effective_ts, arg_max(vip_level, change_id) AS vip_level,
           arg_max(coalesce(kyc_level, 0), change_id) AS kyc_level
    FROM dim_user_history WHERE user_id IN (SELECT user_id FROM dim_user) GROUP BY ALL)"""

ACCOUNT_HISTORY_SQL = f"""
WITH {_ENTRIES},
marked AS (
    SELECT *, lag(vip_level * 10 + kyc_level) OVER (PARTITION BY user_id ORDER BY effective_ts) AS before FROM entries),
starts AS (SELECT * FROM marked WHERE before IS DISTINCT FROM vip_level * 10 + kyc_level)
SELECT user_id, vip_level, kyc_level::TINYINT AS kyc_level, effective_ts AS valid_from,
       lead(effective_ts) OVER w AS valid_to, lead(effective_ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY effective_ts)
"""

ORDER_FILL_LATENCY_SQL = """
WITH fills AS (
    SELECT order_id, any_value(base_asset_id) AS base_asset_id, min(update_ts) AS t,
           epoch_us(min(update_ts)) - epoch_us(any_value(create_ts)) AS us
    FROM fact_order WHERE upper(trim(status)) = 'FILLED' GROUP BY order_id)
SELECT base_asset_id, t::DATE AS fill_date, count(*) AS filled, sum(us) / 1e6 / count(*) AS mean_seconds,
       count(*) FILTER (us <= 60e6) AS within_minute, count(*) FILTER (us <= 3600e6) AS within_hour
FROM fills GROUP BY ALL
"""

FEES_BY_TIER_IN_FORCE_SQL = f"""
WITH {_ENTRIES},
t AS (SELECT DISTINCT trade_id, user_id, amount, fee, ts FROM fact_trade),
held AS (
    SELECT t.*, coalesce(e.vip_level, u.vip_level) AS level
    FROM t JOIN dim_user u USING (user_id) ASOF LEFT JOIN entries e ON t.user_id = e.user_id AND t.ts >= e.effective_ts),
rates AS (
    SELECT unnest([0, 1, 2, 3, 4, 5]) AS level,
           unnest([0.0010, 0.0009, 0.0008, 0.0007, 0.0005, 0.0003]::DECIMAL(5, 4)[]) AS rate)
SELECT strftime(ts, '%Y-%m') AS ym, level::TINYINT AS vip_level, count(DISTINCT user_id) AS traders, count(*) AS trades,
       round(sum(amount), 2) AS gmv, round(sum(fee), 2) AS fee, round(sum(round(amount * rate, 8)), 2) AS fee_due
FROM held LEFT JOIN rates USING (level) GROUP BY ALL
"""

VIP_TIER_MIGRATION_SQL = f"""
WITH {_ENTRIES},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(effective_ts))::TIMESTAMP,
                                  date_trunc('month', max(effective_ts))::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM entries),
grid AS (SELECT user_id, m, m + INTERVAL 1 MONTH AS n FROM months, (SELECT DISTINCT user_id FROM entries)),
moves AS (
    SELECT g.m, a.vip_level AS from_level, b.vip_level AS to_level
    FROM grid g ASOF JOIN entries a ON g.user_id = a.user_id AND g.m >= a.effective_ts
    ASOF JOIN entries b ON g.user_id = b.user_id AND g.n >= b.effective_ts),
counts AS (SELECT m, from_level, to_level, count(*) AS accounts FROM moves GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS ym, from_level, to_level, accounts,
       round((100 * accounts)::DECIMAL(18, 6) / sum(accounts) OVER (PARTITION BY m, from_level), 1)::DECIMAL(38, 1) AS pct
FROM counts
"""

CHANNEL_COHORT_VALUE_SQL = """
WITH u AS (
    SELECT user_id, lower(trim(reg_channel)) AS channel, date_trunc('month', reg_time)::DATE AS cohort
    FROM dim_user WHERE reg_time < TIMESTAMP '2026-08-01'),
cohorts AS (SELECT channel, cohort, count(*) AS users FROM u GROUP BY ALL),
grid AS (
    SELECT *, unnest(range(0, date_diff('month', cohort, DATE '2026-07-01') + 1)) AS month_n FROM cohorts),
t AS (SELECT DISTINCT trade_id, user_id, fee, ts FROM fact_trade),
earned AS (
    SELECT channel, cohort, greatest(date_diff('month', cohort, ts::DATE), 0) AS age, sum(fee) AS fee
    FROM t JOIN u USING (user_id) GROUP BY ALL),
totals AS (
    SELECT g.channel, g.cohort, g.month_n, g.users, coalesce(sum(e.fee), 0) AS fee
    FROM grid g LEFT JOIN earned e ON g.channel = e.channel AND g.cohort = e.cohort AND e.age <= g.month_n GROUP BY ALL)
SELECT channel, strftime(cohort, '%Y-%m') AS cohort_month, month_n::INT AS month_n, users,
       round(fee, 2)::DECIMAL(38, 2) AS fee,
       (((fee * 100000000)::HUGEINT * 200 + users::HUGEINT * 100000000) // (users::HUGEINT * 200000000)
           / 100)::DECIMAL(38, 2) AS fee_per_user
FROM totals
"""

TRADER_PNL_SQL = """
WITH t AS (
    SELECT DISTINCT trade_id, user_id, base_asset_id, upper(trim(side)) AS side, qty, amount, fee
    FROM fact_trade WHERE user_id IS NOT NULL),
totals AS (
    SELECT user_id, base_asset_id, count(*) AS trades, sum(CASE side WHEN 'BUY' THEN qty ELSE -qty END) AS net_qty,
           sum(CASE side WHEN 'BUY' THEN -amount ELSE amount END - fee) AS net_cash
    FROM t WHERE side IN ('BUY', 'SELL') GROUP BY ALL),
marks AS (SELECT asset_id AS base_asset_id, arg_max(close, (kline_date, id)) AS mark_price FROM fact_kline GROUP BY ALL)
SELECT user_id, base_asset_id, trades, net_qty, net_cash, mark_price,
       round(net_cash::DECIMAL(38, 16) + net_qty::DECIMAL(18, 8) * mark_price::DECIMAL(20, 8), 2) AS pnl
FROM totals LEFT JOIN marks USING (base_asset_id)
"""

PASS_THROUGH_WITHDRAWALS_SQL = """
WITH moves AS (
    SELECT DISTINCT id, user_id, upper(trim(direction)) AS direction, amount_usd, ts FROM fact_deposit_withdraw
    WHERE amount_usd > 0 AND user_id IN (SELECT user_id FROM dim_user)),
deposits AS (
    SELECT user_id, ts, max(id) AS id, arg_max(amount_usd, id) AS amount_usd
    FROM moves WHERE direction = 'DEPOSIT' GROUP BY ALL),
pairs AS (
    SELECT w.id AS withdrawal_id, w.user_id, w.amount_usd AS withdrawn_usd, w.ts AS withdrawn_ts,
           d.id AS deposit_id, d.amount_usd AS deposited_usd, d.ts AS deposited_ts
    FROM (SELECT * FROM moves WHERE direction = 'WITHDRAW') w
    ASOF JOIN deposits d ON w.user_id = d.user_id AND w.ts >= d.ts)
SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM fact_trade t
    WHERE t.user_id = p.user_id AND t.amount > 0 AND t.ts BETWEEN p.deposited_ts AND p.withdrawn_ts)
"""
