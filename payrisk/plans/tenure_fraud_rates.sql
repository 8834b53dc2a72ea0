WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT 'new' AS tenure, count(*) FILTER (WHERE (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24)::BIGINT AS payments, avg(CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 THEN coalesce(fraud_flag, 0) END) AS fraud_rate FROM p
UNION ALL
SELECT 'established', count(*) FILTER (WHERE (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 >= 24)::BIGINT, avg(CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 >= 24 THEN coalesce(fraud_flag, 0) END) FROM p
