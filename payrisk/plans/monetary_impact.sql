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
SELECT coalesce(sum(amount) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 1), 0)::BIGINT AS prevented,
  coalesce(sum(amount) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 0), 0)::BIGINT AS wrongly_flagged,
  coalesce(sum(amount) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 1), 0)::BIGINT AS missed,
  coalesce(sum(amount) FILTER (WHERE fraud_probability >= 0.5), 0)::BIGINT AS flagged
FROM sp
