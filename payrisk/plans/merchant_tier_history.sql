WITH m AS (
  SELECT *, lower(trim(merchant_name)) AS name FROM merchants
  QUALIFY row_number() OVER (PARTITION BY lower(trim(merchant_name)), onboarded_at ORDER BY merchant_id DESC) = 1
)
SELECT merchant_id, merchant_name, risk_tier, onboarded_at AS valid_from,
       lead(onboarded_at) OVER (PARTITION BY name ORDER BY onboarded_at) AS valid_to
FROM m
