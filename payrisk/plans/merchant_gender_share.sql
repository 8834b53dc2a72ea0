WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), g AS (
  SELECT merchant_name, consumer_gender, count(*) AS payments FROM p
  WHERE merchant_name IS NOT NULL AND consumer_gender IS NOT NULL GROUP BY 1, 2)
SELECT merchant_name, consumer_gender, payments::BIGINT AS payments,
  payments / sum(payments) OVER (PARTITION BY merchant_name) AS share FROM g
