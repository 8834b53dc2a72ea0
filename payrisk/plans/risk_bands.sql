WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), med AS (SELECT median(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END) AS m FROM p)
SELECT payment_id,
  CASE WHEN amount > 10000 THEN 1.0 WHEN amount > 5000 THEN 0.5 ELSE 0.0 END AS amount_risk,
  CASE WHEN coalesce(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, m) < 25 OR coalesce(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, m) > 60 THEN 1.0 ELSE 0.0 END AS consumer_age_risk
FROM p, med
