WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id,
  avg(coalesce(fraud_flag, 0)) OVER (PARTITION BY coalesce(device, 'Unknown')
    ORDER BY adjusted_pmt_created_at, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS device_risk
FROM p
