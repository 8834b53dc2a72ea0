WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), b AS (
  SELECT coalesce(fraud_flag, 0) AS y,
    CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 1 THEN 1.0 WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 THEN 0.5 ELSE 0.0 END AS account_age_risk,
    CASE WHEN amount > 10000 THEN 1.0 WHEN amount > 5000 THEN 0.5 ELSE 0.0 END AS amount_risk,
    CASE WHEN coalesce(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, med.m) < 25 OR coalesce(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, med.m) > 60 THEN 1.0 ELSE 0.0 END AS consumer_age_risk
  FROM p, (SELECT median(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END) AS m FROM p) med)
SELECT 'account_age_risk' AS feature, CASE WHEN var_pop(account_age_risk) > 0 AND var_pop(y) > 0 THEN corr(account_age_risk, y) END AS correlation FROM b
UNION ALL SELECT 'amount_risk', CASE WHEN var_pop(amount_risk) > 0 AND var_pop(y) > 0 THEN corr(amount_risk, y) END FROM b
UNION ALL SELECT 'consumer_age_risk', CASE WHEN var_pop(consumer_age_risk) > 0 AND var_pop(y) > 0 THEN corr(consumer_age_risk, y) END FROM b
