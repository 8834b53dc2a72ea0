WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT merchant_name, count(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END)::BIGINT AS count, avg(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END) AS mean, stddev_samp(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END) AS std, min(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END)::DOUBLE AS min,
  quantile_cont(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, 0.25) AS p25, quantile_cont(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, 0.5) AS p50, quantile_cont(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, 0.75) AS p75, max(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END)::DOUBLE AS max
FROM p WHERE merchant_name IS NOT NULL GROUP BY 1
