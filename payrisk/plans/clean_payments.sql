WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), m AS (SELECT median(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END) AS m_consumer_age, median(CASE WHEN isnan(consumer_phone_age) THEN NULL ELSE consumer_phone_age END) AS m_consumer_phone_age, median(CASE WHEN isnan(merchant_account_age) THEN NULL ELSE merchant_account_age END) AS m_merchant_account_age, median(CASE WHEN isnan(ltv) THEN NULL ELSE ltv END) AS m_ltv FROM p)
SELECT payment_id, adjusted_pmt_created_at, adjusted_acc_created_at, amount, hashed_consumer_id, merchant_name,
  coalesce(device, 'Unknown') AS device, coalesce(version, 'Unknown') AS version, coalesce(consumer_gender, 'Unknown') AS consumer_gender,
  coalesce(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, m_consumer_age) AS consumer_age,
  coalesce(CASE WHEN isnan(consumer_phone_age) THEN NULL ELSE consumer_phone_age END, m_consumer_phone_age) AS consumer_phone_age,
  coalesce(CASE WHEN isnan(merchant_account_age) THEN NULL ELSE merchant_account_age END, m_merchant_account_age) AS merchant_account_age,
  coalesce(CASE WHEN isnan(ltv) THEN NULL ELSE ltv END, m_ltv) AS ltv,
  coalesce(fraud_flag, 0)::INTEGER AS fraud_flag
FROM p, m
