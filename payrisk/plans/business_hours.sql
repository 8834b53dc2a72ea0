WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id, CASE WHEN hour(adjusted_pmt_created_at) >= 9 AND hour(adjusted_pmt_created_at) < 17 THEN 1 ELSE 0 END AS in_business_hours
FROM p
