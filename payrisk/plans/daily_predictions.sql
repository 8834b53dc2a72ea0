WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id))
SELECT CAST(adjusted_pmt_created_at AS DATE) AS payment_date,
  count(*) FILTER (WHERE fraud_probability >= 0.5)::BIGINT AS predicted_frauds, sum(coalesce(fraud_flag, 0))::BIGINT AS actual_frauds,
  coalesce(sum(amount), 0)::BIGINT AS amount, count(*)::BIGINT AS payments
FROM sp GROUP BY 1
