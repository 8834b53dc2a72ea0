WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), k AS (
  SELECT date_trunc('hour', adjusted_pmt_created_at) AS window_start, count(*)::DOUBLE AS volume,
    avg(CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 THEN 1 ELSE 0 END) AS new_account_rate, avg(amount) AS avg_amount, avg(coalesce(fraud_flag, 0)) AS fraud_rate
  FROM p GROUP BY 1),
l AS (SELECT window_start, 'volume' AS kpi, volume AS observed, 1159.0::DOUBLE AS limit_value FROM k
  UNION ALL SELECT window_start, 'new_account_rate', new_account_rate, 1.509 FROM k
  UNION ALL SELECT window_start, 'avg_amount', avg_amount, 44505.0 FROM k
  UNION ALL SELECT window_start, 'fraud_rate', fraud_rate, 0.0125 FROM k)
SELECT * FROM l WHERE observed > limit_value
