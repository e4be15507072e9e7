"""Reference SQL (DuckDB) for revenue days, segment behaviour and live pass-through alerts."""

UNUSUAL_REVENUE_DAYS_SQL = """
WITH days AS (SELECT CAST(ts AS DATE) AS d, sum(fee) AS fee FROM (SELECT DISTINCT trade_id, fee, ts FROM fact_trade) GROUP BY 1),
calendar AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM days),
filled AS (SELECT c.d, coalesce(fee, 0) AS fee FROM calendar c LEFT JOIN days USING (d)),
pairs AS (SELECT a.d, a.fee, CAST(b.fee AS DOUBLE) AS earlier FROM filled a
          JOIN filled b ON b.d < a.d AND b.d >= a.d - 84 AND (a.d - b.d) % 7 = 0),
bases AS (SELECT d, median(earlier) AS baseline FROM pairs GROUP BY d HAVING count(*) = 12),
spreads AS (SELECT d, any_value(fee) AS fee, any_value(baseline) AS baseline, median(abs(earlier - baseline)) AS spread
            FROM pairs JOIN bases USING (d) GROUP BY d)
SELECT d AS trade_date, CAST(fee AS DECIMAL(30,8)) AS fee, baseline, spread,
       CASE WHEN spread <> 0 THEN (fee - baseline) / (1.4826 * spread) END AS score,
       abs(fee - baseline) > 3 * 1.4826 * spread AS unusual
FROM spreads
"""

STREAM_PASS_THROUGH_ALERTS_SQL = """
WITH cash AS (SELECT DISTINCT id, user_id, upper(trim(direction)) AS direction, amount_usd, ts
              FROM fact_deposit_withdraw WHERE amount_usd > 0),
latest AS (
  SELECT w.id, w.user_id, w.amount_usd, w.ts, max(struct_pack(ts := d.ts, id := d.id)) AS deposit
  FROM cash w JOIN cash d ON d.user_id = w.user_id AND d.direction = 'DEPOSIT' AND d.ts <= w.ts
  WHERE w.direction = 'WITHDRAW' GROUP BY ALL)
SELECT id AS withdrawal_id, user_id, amount_usd AS withdrawn_usd, ts AS withdrawn_ts,
       deposit.id AS deposit_id, deposit.ts AS deposited_ts
FROM latest l
WHERE ts <= deposit.ts + INTERVAL 72 HOURS AND NOT EXISTS (
  SELECT 1 FROM fact_trade t WHERE t.user_id = l.user_id AND t.amount > 0 AND t.ts BETWEEN l.deposit.ts AND l.ts)
"""
