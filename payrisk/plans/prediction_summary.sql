WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)), l AS (SELECT *, CASE WHEN fraud_probability > 0 AND fraud_probability <= 0.3 THEN 'Low'
            WHEN fraud_probability > 0.3 AND fraud_probability <= 0.6 THEN 'Medium'
            WHEN fraud_probability > 0.6 AND fraud_probability <= 0.8 THEN 'High'
            WHEN fraud_probability > 0.8 AND fraud_probability <= 1 THEN 'Very High' END AS lvl FROM sp)
SELECT count(*)::BIGINT AS total_transactions, count(*) FILTER (WHERE fraud_probability >= 0.5)::BIGINT AS flagged_transactions,
  coalesce(sum(amount), 0)::BIGINT AS total_amount, coalesce(sum(amount) FILTER (WHERE fraud_probability >= 0.5), 0)::BIGINT AS flagged_amount,
  count(*) FILTER (WHERE lvl = 'Low')::BIGINT AS low, count(*) FILTER (WHERE lvl = 'Medium')::BIGINT AS medium,
  count(*) FILTER (WHERE lvl = 'High')::BIGINT AS high, count(*) FILTER (WHERE lvl = 'Very High')::BIGINT AS very_high
FROM l
