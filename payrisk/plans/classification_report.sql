WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)), c AS (SELECT count(*) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 0) AS tn,
  count(*) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 0) AS fp,
  count(*) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 1) AS fn,
  count(*) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 1) AS tp FROM sp),
m AS (SELECT *, CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp) / (tp + fp) END AS p1, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp) / (tp + fn) END AS r1, CASE WHEN (tn + fn) = 0 THEN 0.0 ELSE (tn) / (tn + fn) END AS p0, CASE WHEN (tn + fp) = 0 THEN 0.0 ELSE (tn) / (tn + fp) END AS r0,
        tp + fn AS s1, tn + fp AS s0, tp + fp + tn + fn AS n FROM c),
f AS (SELECT *, CASE WHEN (p1 + r1) = 0 THEN 0.0 ELSE (2 * p1 * r1) / (p1 + r1) END AS f1_1, CASE WHEN (p0 + r0) = 0 THEN 0.0 ELSE (2 * p0 * r0) / (p0 + r0) END AS f1_0 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN (n) = 0 THEN 0.0 ELSE (tp + tn) / (n) END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN (n) = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / (n) END, CASE WHEN (n) = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / (n) END, CASE WHEN (n) = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / (n) END, n::BIGINT FROM f
