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
SELECT payment_id, adjusted_pmt_created_at, amount, fraud_probability, CASE WHEN fraud_probability > 0 AND fraud_probability <= 0.3 THEN 'Low'
            WHEN fraud_probability > 0.3 AND fraud_probability <= 0.6 THEN 'Medium'
            WHEN fraud_probability > 0.6 AND fraud_probability <= 0.8 THEN 'High'
            WHEN fraud_probability > 0.8 AND fraud_probability <= 1 THEN 'Very High' END AS risk_level, 1 AS predicted_fraud
FROM sp WHERE fraud_probability > 0.6 AND fraud_probability <= 1
