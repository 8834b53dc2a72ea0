WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), m AS (SELECT merchant_name, avg(amount) AS merchant_avg FROM p WHERE merchant_name IS NOT NULL GROUP BY 1)
SELECT p.payment_id, m.merchant_avg,
  CASE WHEN m.merchant_avg <> 0 THEN p.amount / m.merchant_avg END AS amount_ratio
FROM p LEFT JOIN m USING (merchant_name)
