WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1)
SELECT date_trunc('hour', adjusted_pmt_created_at) AS window_start, count(*)::BIGINT AS payments,
  coalesce(sum(amount), 0)::BIGINT AS amount, avg(fraud_probability) AS mean_score,
  count(*) FILTER (WHERE fraud_probability >= 0.5)::BIGINT AS flagged
FROM p LEFT JOIN s USING (payment_id) GROUP BY 1
