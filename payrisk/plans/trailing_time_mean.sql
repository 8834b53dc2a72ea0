WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), l AS (
  SELECT payment_id, hashed_consumer_id, adjusted_pmt_created_at AS t,
    lag(amount) OVER (PARTITION BY hashed_consumer_id ORDER BY adjusted_pmt_created_at, payment_id) AS la
  FROM p)
SELECT a.payment_id,
  CASE WHEN a.hashed_consumer_id IS NOT NULL THEN
    (SELECT avg(b.la) FROM l b WHERE b.hashed_consumer_id = a.hashed_consumer_id
       AND b.t >= a.t - INTERVAL 24 HOUR AND b.t < a.t) END AS amount_mean_24h
FROM l a
