WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), o AS (
  SELECT payment_id, hashed_consumer_id, adjusted_pmt_created_at AS t,
    row_number() OVER (PARTITION BY hashed_consumer_id ORDER BY adjusted_pmt_created_at, payment_id) AS rn,
    min(adjusted_pmt_created_at) OVER (PARTITION BY hashed_consumer_id) AS first_t
  FROM p)
SELECT a.payment_id,
  CASE WHEN a.hashed_consumer_id IS NULL THEN 0 ELSE
    (SELECT count(*) FROM o b WHERE b.hashed_consumer_id = a.hashed_consumer_id AND b.rn <= a.rn AND b.t > a.t - INTERVAL 1 HOUR)
    - CASE WHEN a.first_t > a.t - INTERVAL 1 HOUR THEN 1 ELSE 0 END END::BIGINT AS tx_count_1H,
  CASE WHEN a.hashed_consumer_id IS NULL THEN 0 ELSE
    (SELECT count(*) FROM o b WHERE b.hashed_consumer_id = a.hashed_consumer_id AND b.rn <= a.rn AND b.t > a.t - INTERVAL 24 HOUR)
    - CASE WHEN a.first_t > a.t - INTERVAL 24 HOUR THEN 1 ELSE 0 END END::BIGINT AS tx_count_24H
FROM o a
