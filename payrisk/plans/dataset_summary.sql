WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT count(*)::BIGINT AS total_payments, sum(coalesce(fraud_flag, 0))::BIGINT AS fraud_payments,
       100.0 * sum(coalesce(fraud_flag, 0)) / count(*) AS fraud_rate_pct
FROM p
