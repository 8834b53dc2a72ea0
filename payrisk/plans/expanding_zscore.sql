WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), w AS (
  SELECT payment_id, hashed_consumer_id, amount,
    avg(amount) OVER o AS m, stddev_samp(amount) OVER o AS sd
  FROM p
  WINDOW o AS (PARTITION BY hashed_consumer_id ORDER BY adjusted_pmt_created_at, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT payment_id,
  CASE WHEN hashed_consumer_id IS NOT NULL AND amount IS NOT NULL THEN
    (amount - m) / (CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END) END AS amount_zscore_consumer
FROM w
