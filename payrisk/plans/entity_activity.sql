WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), ip AS (SELECT count(*) AS n FROM p WHERE hashed_ip IS NOT NULL GROUP BY hashed_ip),
cs AS (SELECT count(*) AS n FROM p WHERE hashed_consumer_id IS NOT NULL GROUP BY hashed_consumer_id)
SELECT 'ip' AS entity, count(n)::BIGINT AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n)::DOUBLE AS min,
  quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n)::DOUBLE AS max FROM ip
UNION ALL SELECT 'consumer', count(n)::BIGINT AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n)::DOUBLE AS min,
  quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n)::DOUBLE AS max FROM cs
