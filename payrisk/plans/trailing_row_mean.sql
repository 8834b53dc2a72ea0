WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), g AS (SELECT avg(amount) AS ma, avg((epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0) AS mg FROM p),
w AS (
  SELECT payment_id, hashed_consumer_id,
    avg(amount) OVER o AS ra, avg((epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0) OVER o AS rg
  FROM p
  WINDOW o AS (PARTITION BY hashed_consumer_id ORDER BY adjusted_pmt_created_at, payment_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT payment_id,
  coalesce(CASE WHEN hashed_consumer_id IS NOT NULL THEN ra END, ma) AS amount_rolling_mean,
  coalesce(CASE WHEN hashed_consumer_id IS NOT NULL THEN rg END, mg) AS account_age_hours_rolling_mean
FROM w, g
