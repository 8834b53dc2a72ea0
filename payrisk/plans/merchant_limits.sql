WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), t AS (
  SELECT substr(section, 6) AS risk_tier,
    max(CASE WHEN name = 'single_limit' THEN value END) AS single_limit,
    max(CASE WHEN name = 'daily_limit' THEN value END) AS daily_limit
  FROM alert_settings WHERE section LIKE 'tier_%' GROUP BY 1),
r AS (SELECT lower(trim(merchant_name)) AS n, merchant_name AS merchant, onboarded_at, single_limit, daily_limit
      FROM merchants LEFT JOIN t USING (risk_tier)),
ps AS (
  SELECT p.payment_id, p.amount, p.adjusted_pmt_created_at AS ts, r.merchant, r.single_limit FROM p JOIN r
    ON lower(trim(p.merchant_name)) = r.n AND r.onboarded_at <= p.adjusted_pmt_created_at
  QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY r.onboarded_at DESC) = 1),
d AS (SELECT lower(trim(merchant_name)) AS n, CAST(adjusted_pmt_created_at AS DATE) AS dt, sum(amount) AS total
      FROM p WHERE merchant_name IS NOT NULL GROUP BY 1, 2),
ds AS (SELECT d.dt, d.total, r.merchant, r.daily_limit FROM d JOIN r ON d.n = r.n AND r.onboarded_at <= CAST(d.dt AS TIMESTAMP)
       QUALIFY row_number() OVER (PARTITION BY d.n, d.dt ORDER BY r.onboarded_at DESC) = 1)
SELECT 'single' AS rule, merchant, CAST(ts AS DATE) AS payment_date, payment_id, amount::BIGINT AS observed, single_limit::BIGINT AS limit_value
FROM ps WHERE amount > single_limit
UNION ALL
SELECT 'daily', merchant, dt, NULL::BIGINT, total::BIGINT, daily_limit::BIGINT FROM ds WHERE total > daily_limit
