WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), g AS (
  SELECT CASE WHEN CAST(adjusted_pmt_created_at AS DATE) < DATE '2025-03-11' THEN 'before'
              WHEN CAST(adjusted_pmt_created_at AS DATE) = DATE '2025-03-11' THEN 'during' ELSE 'after' END AS period,
         count(*) AS payments, avg(amount) AS avg_amount, count(DISTINCT hashed_ip) AS ips
  FROM p GROUP BY 1)
SELECT period, payments::BIGINT AS payments, avg_amount, CASE WHEN ips > 0 THEN payments / ips END AS payments_per_ip FROM g
