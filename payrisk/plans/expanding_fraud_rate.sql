WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id,
  CASE WHEN merchant_name IS NOT NULL THEN avg(coalesce(fraud_flag, 0)) OVER (PARTITION BY merchant_name
    ORDER BY adjusted_pmt_created_at, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS merchant_prior_fraud_rate
FROM p
