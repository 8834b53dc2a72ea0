WITH l AS (
  SELECT * FROM payment_feed QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY received_at) = 1
),
c AS (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_matches(trim(payment_id), '^[0-9]+$'), false) THEN 'payment_id'
    WHEN NOT coalesce(regexp_matches(adjusted_pmt_created_at, '^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
                      AND TRY_CAST(replace(adjusted_pmt_created_at, '/', '-') AS TIMESTAMP) IS NOT NULL, false) THEN 'payment_time'
    WHEN NOT coalesce(regexp_matches(trim(amount), '^[0-9]+(\.0)?$'), false) THEN 'amount'
    WHEN coalesce(fraud_flag, '') NOT IN ('', '0', '1', '0.0', '1.0') THEN 'label'
  END AS reason
  FROM l
),
t AS (
  SELECT
    CAST(trim(payment_id) AS BIGINT) AS payment_id,
    TRY_CAST(replace(adjusted_pmt_created_at, '/', '-') AS TIMESTAMP) AS adjusted_pmt_created_at,
    CASE WHEN regexp_matches(adjusted_acc_created_at, '^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$') THEN TRY_CAST(replace(adjusted_acc_created_at, '/', '-') AS TIMESTAMP) END AS adjusted_acc_created_at,
    CAST(regexp_replace(trim(amount), '\.0$', '') AS BIGINT) AS amount,
    nullif(hashed_consumer_id, '') AS hashed_consumer_id,
    nullif(hashed_ip, '') AS hashed_ip,
    nullif(hashed_consumer_email, '') AS hashed_consumer_email,
    nullif(hashed_buyer_email, '') AS hashed_buyer_email,
    nullif(hashed_consumer_phone, '') AS hashed_consumer_phone,
    nullif(hashed_buyer_phone, '') AS hashed_buyer_phone,
    nullif(merchant_name, '') AS merchant_name,
    nullif(device, '') AS device,
    nullif(version, '') AS version,
    nullif(consumer_gender, '') AS consumer_gender,
    CASE WHEN isnan(TRY_CAST(trim(consumer_age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(consumer_age) AS DOUBLE) END AS consumer_age,
    CASE WHEN isnan(TRY_CAST(trim(consumer_phone_age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(consumer_phone_age) AS DOUBLE) END AS consumer_phone_age,
    CASE WHEN isnan(TRY_CAST(trim(merchant_account_age) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(merchant_account_age) AS DOUBLE) END AS merchant_account_age,
    CASE WHEN isnan(TRY_CAST(trim(ltv) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(ltv) AS DOUBLE) END AS ltv,
    CASE WHEN coalesce(fraud_flag, '') = '' THEN NULL ELSE CAST(CAST(fraud_flag AS DOUBLE) AS INTEGER) END AS fraud_flag,
    received_at,
    batch_id,
    line_no
  FROM c WHERE reason IS NULL
),
w AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT payment_id, adjusted_pmt_created_at, adjusted_acc_created_at, amount, hashed_consumer_id, hashed_ip, hashed_consumer_email, hashed_buyer_email, hashed_consumer_phone, hashed_buyer_phone, merchant_name, device, version, consumer_gender, consumer_age, consumer_phone_age, merchant_account_age, ltv, fraud_flag, received_at FROM p WHERE payment_id NOT IN (SELECT payment_id FROM w)
UNION ALL
SELECT payment_id, adjusted_pmt_created_at, adjusted_acc_created_at, amount, hashed_consumer_id, hashed_ip, hashed_consumer_email, hashed_buyer_email, hashed_consumer_phone, hashed_buyer_phone, merchant_name, device, version, consumer_gender, consumer_age, consumer_phone_age, merchant_account_age, ltv, fraud_flag, received_at FROM w
