WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), r AS (
  SELECT payment_id, amount, hashed_consumer_id,
    sum(amount) OVER (PARTITION BY hashed_consumer_id, CAST(adjusted_pmt_created_at AS DATE)
      ORDER BY adjusted_pmt_created_at, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM p)
SELECT payment_id, 'single' AS rule, amount::BIGINT AS observed, 100000::BIGINT AS limit_value FROM r WHERE amount > 100000
UNION ALL
SELECT payment_id, 'daily', running::BIGINT, 1000000::BIGINT FROM r
WHERE hashed_consumer_id IS NOT NULL AND amount IS NOT NULL AND running > 1000000
