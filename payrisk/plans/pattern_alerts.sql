WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), v AS (
  SELECT a.payment_id, a.hashed_consumer_id, (epoch_us(a.adjusted_pmt_created_at) - epoch_us(a.adjusted_acc_created_at)) / 3600000000.0 AS age,
    (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
       AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 1 HOUR
       AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at) AS c1,
    CASE WHEN a.merchant_name IS NOT NULL THEN avg(coalesce(fraud_flag, 0)) OVER (PARTITION BY a.merchant_name
       ORDER BY a.adjusted_pmt_created_at, a.payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS mr
  FROM p a)
SELECT payment_id, 'velocity' AS rule, c1::DOUBLE AS observed, 10.0 AS threshold FROM v WHERE hashed_consumer_id IS NOT NULL AND c1 > 10
UNION ALL SELECT payment_id, 'new_account', age, 24.0 FROM v WHERE age < 24
UNION ALL SELECT payment_id, 'merchant_risk', mr, 0.7 FROM v WHERE mr > 0.7
