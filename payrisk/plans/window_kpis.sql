WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT date_trunc('hour', adjusted_pmt_created_at) AS window_start, count(*)::BIGINT AS volume,
  avg(CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 THEN 1 ELSE 0 END) AS new_account_rate, avg(amount) AS avg_amount, avg(coalesce(fraud_flag, 0)) AS fraud_rate
FROM p GROUP BY 1
