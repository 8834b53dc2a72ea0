WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), h AS (SELECT date_trunc('hour', adjusted_pmt_created_at) AS hr, count(*) AS n FROM p GROUP BY 1),
sp AS (SELECT unnest(generate_series((SELECT min(hr) FROM h), (SELECT max(hr) FROM h), INTERVAL 1 HOUR)) AS hs),
c AS (SELECT coalesce(n, 0) AS n FROM sp LEFT JOIN h ON h.hr = sp.hs)
SELECT count(n)::BIGINT AS hours, avg(n) AS mean, stddev_samp(n) AS std, min(n)::DOUBLE AS min,
  quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n)::DOUBLE AS max FROM c
