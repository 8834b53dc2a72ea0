WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), f AS (SELECT hashed_ip, min(adjusted_pmt_created_at) AS ff FROM p WHERE coalesce(fraud_flag, 0) = 1 AND hashed_ip IS NOT NULL GROUP BY 1)
SELECT p.payment_id, CASE WHEN f.ff < p.adjusted_pmt_created_at THEN 1 ELSE 0 END AS ip_prior_fraud
FROM p LEFT JOIN f USING (hashed_ip)
