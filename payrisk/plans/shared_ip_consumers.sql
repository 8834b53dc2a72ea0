WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), g AS (
  SELECT hashed_ip, count(DISTINCT hashed_consumer_id) AS consumers, count(*) AS payments, sum(coalesce(fraud_flag, 0)) AS frauds
  FROM p WHERE hashed_ip IS NOT NULL GROUP BY 1)
SELECT rank::INTEGER AS rank, hashed_ip, consumers::BIGINT AS consumers, payments::BIGINT AS payments, frauds::BIGINT AS frauds FROM (
  SELECT *, row_number() OVER (ORDER BY consumers DESC, payments DESC, hashed_ip) AS rank FROM g) WHERE rank <= 20
