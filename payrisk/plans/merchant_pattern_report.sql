WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), v AS (
  SELECT a.*, (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
     AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 1 HOUR
     AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at) AS c1
  FROM p a WHERE merchant_name IS NOT NULL)
SELECT merchant_name, count(*)::BIGINT AS total_transactions,
  100.0 * avg(coalesce(fraud_flag, 0)) AS fraud_rate, avg(amount) AS avg_transaction, sum(amount)::BIGINT AS total_volume,
  avg(CASE WHEN merchant_account_age = 0 THEN 1 ELSE 0 END) AS new_account_rate,
  avg(CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 1 THEN 1 ELSE 0 END) AS high_risk_rate,
  count(hashed_consumer_id) / nullif(count(DISTINCT hashed_consumer_id), 0) AS avg_tx_per_user,
  avg(CASE WHEN c1 > 2 THEN 1 ELSE 0 END) AS high_velocity_rate,
  avg(CASE WHEN merchant_account_age > 30 THEN 1 ELSE 0 END) AS repeat_customer_rate
FROM v GROUP BY merchant_name
