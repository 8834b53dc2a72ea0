WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)),
d AS (
  SELECT CAST(adjusted_pmt_created_at AS DATE) AS payment_date,
    count(*) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 0) AS tn,
    count(*) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 0) AS fp,
    count(*) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 1) AS fn,
    count(*) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 1) AS tp,
    coalesce(sum(amount) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 1), 0) AS prevented,
    coalesce(sum(amount) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 0), 0) AS wrongly_flagged,
    coalesce(sum(amount) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 1), 0) AS missed
  FROM sp GROUP BY 1),
m AS (SELECT *, CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp) / (tp + fp) END AS pr, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp) / (tp + fn) END AS rc FROM d)
SELECT payment_date, (tp + fp + tn + fn)::BIGINT AS payments, (tp + fp)::BIGINT AS predicted_frauds,
  (tp + fn)::BIGINT AS actual_frauds, prevented::BIGINT AS prevented, wrongly_flagged::BIGINT AS wrongly_flagged,
  missed::BIGINT AS missed, CASE WHEN (tp + fp + tn + fn) = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy, pr AS precision, rc AS recall,
  CASE WHEN (pr + rc) = 0 THEN 0.0 ELSE (2 * pr * rc) / (pr + rc) END AS f1
FROM m
