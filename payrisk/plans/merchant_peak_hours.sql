WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), g AS (
  SELECT merchant_name, hour(adjusted_pmt_created_at)::INTEGER AS payment_hour, avg(coalesce(fraud_flag, 0)) AS fraud_rate
  FROM p WHERE merchant_name IS NOT NULL GROUP BY 1, 2)
SELECT merchant_name, rank::INTEGER AS rank, payment_hour, fraud_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_name ORDER BY fraud_rate DESC, payment_hour) AS rank FROM g)
WHERE rank <= 3
