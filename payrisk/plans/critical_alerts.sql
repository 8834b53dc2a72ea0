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
SELECT payment_id, hashed_consumer_id, amount, fraud_probability FROM sp
WHERE fraud_probability >= (SELECT value FROM alert_settings WHERE section = 'high_risk' AND name = 'critical_score')
  AND amount >= (SELECT value FROM alert_settings WHERE section = 'high_risk' AND name = 'critical_min_amount')
