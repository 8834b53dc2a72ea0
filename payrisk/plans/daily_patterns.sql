WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT day(adjusted_pmt_created_at)::INTEGER AS payment_day, count(*)::BIGINT AS payments,
  round_even(avg(coalesce(fraud_flag, 0)), 4) AS fraud_rate, sum(coalesce(fraud_flag, 0))::BIGINT AS frauds,
  round_even(avg(amount), 4) AS amount_mean, sum(amount)::BIGINT AS amount_sum
FROM p GROUP BY 1
