WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
q AS (SELECT quantile_cont(amount, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS v FROM p)
SELECT unnest([25, 50, 75, 90, 95, 99])::INTEGER AS percentile, unnest(v) AS amount FROM q
