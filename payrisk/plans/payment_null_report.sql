SELECT column_name, true AS present, (SELECT count(*) FROM payments)::BIGINT AS rows, nulls::BIGINT AS nulls FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE payment_id IS NULL) AS payment_id,
    count(*) FILTER (WHERE adjusted_pmt_created_at IS NULL) AS adjusted_pmt_created_at,
    count(*) FILTER (WHERE adjusted_acc_created_at IS NULL) AS adjusted_acc_created_at,
    count(*) FILTER (WHERE amount IS NULL) AS amount,
    count(*) FILTER (WHERE hashed_consumer_id IS NULL) AS hashed_consumer_id,
    count(*) FILTER (WHERE hashed_ip IS NULL) AS hashed_ip,
    count(*) FILTER (WHERE hashed_consumer_email IS NULL) AS hashed_consumer_email,
    count(*) FILTER (WHERE hashed_buyer_email IS NULL) AS hashed_buyer_email,
    count(*) FILTER (WHERE hashed_consumer_phone IS NULL) AS hashed_consumer_phone,
    count(*) FILTER (WHERE hashed_buyer_phone IS NULL) AS hashed_buyer_phone,
    count(*) FILTER (WHERE merchant_name IS NULL) AS merchant_name,
    count(*) FILTER (WHERE device IS NULL) AS device,
    count(*) FILTER (WHERE version IS NULL) AS version,
    count(*) FILTER (WHERE consumer_gender IS NULL) AS consumer_gender,
    count(*) FILTER (WHERE consumer_age IS NULL OR isnan(consumer_age)) AS consumer_age,
    count(*) FILTER (WHERE consumer_phone_age IS NULL OR isnan(consumer_phone_age)) AS consumer_phone_age,
    count(*) FILTER (WHERE merchant_account_age IS NULL OR isnan(merchant_account_age)) AS merchant_account_age,
    count(*) FILTER (WHERE ltv IS NULL OR isnan(ltv)) AS ltv,
    count(*) FILTER (WHERE fraud_flag IS NULL) AS fraud_flag
  FROM payments) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
