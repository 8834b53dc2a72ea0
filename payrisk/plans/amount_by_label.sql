WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT coalesce(fraud_flag, 0)::INTEGER AS label, count(amount)::BIGINT AS count, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount)::DOUBLE AS min,
  quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75, max(amount)::DOUBLE AS max FROM p GROUP BY 1
