WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), h AS (SELECT date_trunc('hour', adjusted_pmt_created_at) AS hr, count(*) AS n FROM p GROUP BY 1),
sp AS (SELECT unnest(generate_series((SELECT min(hr) FROM h), (SELECT max(hr) FROM h), INTERVAL 1 HOUR)) AS hour_start)
SELECT hour_start, coalesce(n, 0)::BIGINT AS payments,
  avg(coalesce(n, 0)) OVER (ORDER BY hour_start ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS trend
FROM sp LEFT JOIN h ON h.hr = sp.hour_start
