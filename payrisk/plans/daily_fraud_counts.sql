WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT CAST(adjusted_pmt_created_at AS DATE) AS payment_date, sum(coalesce(fraud_flag, 0))::BIGINT AS frauds
FROM p GROUP BY 1 HAVING sum(coalesce(fraud_flag, 0)) > 0
