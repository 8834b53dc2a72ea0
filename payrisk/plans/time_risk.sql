WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT 'hour' AS dimension, hour(adjusted_pmt_created_at)::INTEGER AS bucket, count(*)::BIGINT AS payments, avg(coalesce(fraud_flag, 0)) AS fraud_rate FROM p GROUP BY 2
UNION ALL
SELECT 'day', day(adjusted_pmt_created_at)::INTEGER, count(*)::BIGINT, avg(coalesce(fraud_flag, 0)) FROM p GROUP BY 2
UNION ALL
SELECT 'weekend', CASE WHEN dayofweek(adjusted_pmt_created_at) IN (0, 6) THEN 1 ELSE 0 END, count(*)::BIGINT, avg(coalesce(fraud_flag, 0)) FROM p GROUP BY 2
