WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id,
  CASE WHEN hashed_consumer_id IS NOT NULL THEN (row_number() OVER o - 1)::BIGINT END AS payment_seq,
  CASE WHEN hashed_consumer_id IS NOT NULL THEN
    (epoch_us(adjusted_pmt_created_at) - epoch_us(lag(adjusted_pmt_created_at) OVER o)) / 1000000.0 END AS seconds_since_previous
FROM p
WINDOW o AS (PARTITION BY hashed_consumer_id ORDER BY adjusted_pmt_created_at, payment_id)
