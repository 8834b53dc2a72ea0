WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)), g AS (SELECT unnest(range(0, 100)) / 99.0 AS t),
c AS (SELECT t, count(*) FILTER (WHERE fraud_probability >= t AND coalesce(fraud_flag, 0) = 1) AS tp,
        count(*) FILTER (WHERE fraud_probability >= t AND coalesce(fraud_flag, 0) = 0) AS fp,
        count(*) FILTER (WHERE coalesce(fraud_flag, 0) = 1) AS P FROM g, sp GROUP BY t),
m AS (SELECT t, CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp) / (tp + fp) END AS pr, CASE WHEN (P) = 0 THEN 0.0 ELSE (tp) / (P) END AS rc FROM c)
SELECT t AS threshold, CASE WHEN (pr + rc) = 0 THEN 0.0 ELSE (2 * pr * rc) / (pr + rc) END AS f_score, pr AS precision, rc AS recall
FROM m ORDER BY f_score DESC, t LIMIT 1
