WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), c AS (
  SELECT a.payment_id,
    CASE WHEN a.hashed_consumer_id IS NOT NULL THEN (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
       AND b.adjusted_pmt_created_at > a.adjusted_pmt_created_at - INTERVAL 1 HOUR
       AND b.adjusted_pmt_created_at <= a.adjusted_pmt_created_at) END::BIGINT AS consumer_count_1h,
    CASE WHEN a.hashed_ip IS NOT NULL THEN (SELECT count(*) FROM p b WHERE b.hashed_ip = a.hashed_ip
       AND b.adjusted_pmt_created_at > a.adjusted_pmt_created_at - INTERVAL 1 HOUR
       AND b.adjusted_pmt_created_at <= a.adjusted_pmt_created_at) END::BIGINT AS ip_count_1h
  FROM p a)
SELECT payment_id, consumer_count_1h, ip_count_1h,
  CASE WHEN consumer_count_1h > 3 OR ip_count_1h > 3 THEN 1 ELSE 0 END AS over_limit
FROM c
