WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT CASE WHEN adjusted_pmt_created_at < TIMESTAMP '2025-03-15 00:00:00' THEN 'train' ELSE 'test' END AS split,
       coalesce(fraud_flag, 0)::INTEGER AS label, count(*)::BIGINT AS payments
FROM p GROUP BY 1, 2
