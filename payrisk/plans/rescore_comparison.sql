WITH s AS (
  SELECT DISTINCT payment_id, model_version, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL AND model_version IN ('gbt_2025_02', 'gbt_2025_03')),
pr AS (SELECT o.payment_id, o.fraud_probability AS o, n.fraud_probability AS n
  FROM s o JOIN s n ON o.payment_id = n.payment_id AND o.model_version = 'gbt_2025_02' AND n.model_version = 'gbt_2025_03'
  WHERE o.payment_id IN (SELECT payment_id FROM payments))
SELECT count(*)::BIGINT AS pairs, avg(n - o) AS mean_shift, avg(abs(n - o)) AS mean_abs_shift,
  count(*) FILTER (WHERE o >= 0.5)::BIGINT AS flagged_old, count(*) FILTER (WHERE n >= 0.5)::BIGINT AS flagged_new,
  count(*) FILTER (WHERE (o >= 0.5) = (n >= 0.5))::BIGINT AS agree FROM pr
