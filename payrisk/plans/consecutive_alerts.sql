WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1),
w AS (
  SELECT p.payment_id, p.hashed_consumer_id, p.adjusted_pmt_created_at AS t,
    sum(CASE WHEN s.fraud_probability >= 0.9 THEN 1 ELSE 0 END) OVER o3 AS run,
    count(*) OVER o3 AS cnt,
    lag(p.adjusted_pmt_created_at, 2) OVER o AS first_t
  FROM p LEFT JOIN s USING (payment_id)
  WHERE p.hashed_consumer_id IS NOT NULL
  WINDOW o AS (PARTITION BY p.hashed_consumer_id ORDER BY p.adjusted_pmt_created_at, p.payment_id),
         o3 AS (PARTITION BY p.hashed_consumer_id ORDER BY p.adjusted_pmt_created_at, p.payment_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT payment_id, hashed_consumer_id, first_t AS first_payment_at FROM w
WHERE cnt = 3 AND run = 3 AND t - first_t <= INTERVAL 1 HOUR
