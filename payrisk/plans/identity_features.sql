WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), m AS (
  SELECT payment_id,
    CASE WHEN hashed_buyer_email = hashed_consumer_email THEN 1 ELSE 0 END AS email_match,
    CASE WHEN hashed_buyer_phone = hashed_consumer_phone THEN 1 ELSE 0 END AS phone_match
  FROM p)
SELECT payment_id, email_match, phone_match,
       CASE WHEN email_match = 0 OR phone_match = 0 THEN 1 ELSE 0 END AS identity_mismatch
FROM m
