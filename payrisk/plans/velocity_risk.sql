WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), v AS (
  SELECT a.*, CASE WHEN a.hashed_consumer_id IS NULL THEN 0 ELSE (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
     AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 1 HOUR
     AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at) END AS c1
  FROM p a),
g AS (SELECT avg(CASE WHEN c1 > 2 THEN coalesce(fraud_flag, 0) END) AS h, avg(CASE WHEN c1 <= 2 THEN coalesce(fraud_flag, 0) END) AS n FROM v)
SELECT h AS high_velocity_fraud_rate, n AS normal_velocity_fraud_rate,
  CASE WHEN n <> 0 THEN h / n END AS velocity_risk_ratio FROM g
