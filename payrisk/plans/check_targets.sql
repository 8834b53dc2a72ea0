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
m AS (SELECT CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp) / (tp + fp) END AS pr, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp) / (tp + fn) END AS rc, CASE WHEN (fp + tn) = 0 THEN 0.0 ELSE (fp) / (fp + tn) END AS fpr FROM c),
o AS (SELECT 'precision' AS metric, pr AS observed, 'min_precision' AS setting, 'min' AS dir FROM m
      UNION ALL SELECT 'recall', rc, 'min_recall', 'min' FROM m
      UNION ALL SELECT 'f1', CASE WHEN (pr + rc) = 0 THEN 0.0 ELSE (2 * pr * rc) / (pr + rc) END, 'min_f1', 'min' FROM m
      UNION ALL SELECT 'false_positive_rate', fpr, 'max_false_positive_rate', 'max' FROM m)
SELECT metric, observed, a.value AS target,
  CASE WHEN dir = 'min' THEN observed >= a.value ELSE observed <= a.value END AS passed
FROM o LEFT JOIN alert_settings a ON a.section = 'targets' AND a.name = o.setting
