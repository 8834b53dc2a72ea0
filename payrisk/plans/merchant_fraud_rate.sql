WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id, merchant_name,
  CASE WHEN merchant_name IS NOT NULL THEN avg(coalesce(fraud_flag, 0)) OVER (PARTITION BY merchant_name) END AS merchant_fraud_rate
FROM p
