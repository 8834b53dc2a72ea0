WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), st AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM p)
SELECT payment_id, amount, (amount - m) / sd AS amount_zscore FROM p, st
WHERE sd > 0 AND abs((amount - m) / sd) > 3
