WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)), g AS (SELECT fraud_probability AS s, sum(coalesce(fraud_flag, 0)) AS pos, count(*) - sum(coalesce(fraud_flag, 0)) AS neg FROM sp GROUP BY 1),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp, sum(pos) OVER () AS P FROM g),
pts AS (SELECT 1e300 AS s, 0.0 AS r, 1.0 AS p UNION ALL SELECT s, tp / P, tp / (tp + fp) FROM c WHERE P > 0),
a AS (SELECT r, p FROM pts WHERE r < 0.8 ORDER BY s ASC LIMIT 1),
b AS (SELECT r, p FROM pts WHERE r >= 0.8 ORDER BY s DESC LIMIT 1)
SELECT 0.8 AS target_recall,
  (SELECT CASE WHEN b.r = 0.8 THEN b.p ELSE a.p + (b.p - a.p) * (0.8 - a.r) / (b.r - a.r) END FROM a, b) AS precision
