WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id, (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 AS account_age_hours,
       hour(adjusted_pmt_created_at)::INTEGER AS payment_hour,
       day(adjusted_pmt_created_at)::INTEGER AS payment_day,
       CAST(adjusted_pmt_created_at AS DATE) AS payment_date,
       CASE WHEN dayofweek(adjusted_pmt_created_at) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 1 THEN 1.0 WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 THEN 0.5 ELSE 0.0 END AS account_age_risk
FROM p
