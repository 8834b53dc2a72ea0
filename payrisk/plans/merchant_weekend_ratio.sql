WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), g AS (
  SELECT merchant_name,
    avg(CASE WHEN dayofweek(adjusted_pmt_created_at) IN (0, 6) THEN coalesce(fraud_flag, 0) END) AS weekend_rate,
    avg(CASE WHEN dayofweek(adjusted_pmt_created_at) NOT IN (0, 6) THEN coalesce(fraud_flag, 0) END) AS weekday_rate
  FROM p WHERE merchant_name IS NOT NULL GROUP BY 1)
SELECT merchant_name, weekend_rate, weekday_rate,
  CASE WHEN weekday_rate <> 0 THEN weekend_rate / weekday_rate END AS weekend_ratio FROM g
