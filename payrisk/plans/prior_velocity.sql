WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT a.payment_id,
  (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
     AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 1 HOUR
     AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at)::BIGINT AS tx_count_1H,
  (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
     AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 24 HOUR
     AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at)::BIGINT AS tx_count_24H
FROM p a
