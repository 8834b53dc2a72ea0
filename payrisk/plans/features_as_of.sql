WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), b AS (SELECT * FROM p WHERE adjusted_pmt_created_at < TIMESTAMP '2025-03-15 00:00:00' AND hashed_consumer_id IS NOT NULL),
l AS (SELECT hashed_consumer_id, adjusted_pmt_created_at AS last_payment_at, adjusted_acc_created_at AS acc FROM b
      QUALIFY row_number() OVER (PARTITION BY hashed_consumer_id ORDER BY adjusted_pmt_created_at DESC, payment_id DESC) = 1),
c AS (SELECT hashed_consumer_id,
        count(*) FILTER (WHERE adjusted_pmt_created_at >= TIMESTAMP '2025-03-14 23:00:00') AS count_1h,
        count(*) FILTER (WHERE adjusted_pmt_created_at >= TIMESTAMP '2025-03-14 00:00:00') AS count_24h
      FROM b GROUP BY 1)
SELECT l.hashed_consumer_id,
  (epoch_us(TIMESTAMP '2025-03-15 00:00:00') - epoch_us(l.acc)) / 3600000000.0 AS account_age_hours,
  c.count_1h::BIGINT AS count_1h, c.count_24h::BIGINT AS count_24h, l.last_payment_at
FROM l JOIN c USING (hashed_consumer_id)
