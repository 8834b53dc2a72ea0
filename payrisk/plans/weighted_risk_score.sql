WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), c AS (
  SELECT a.*, (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
     AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 1 HOUR
     AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at) AS c1
  FROM p a),
r AS (SELECT payment_id,
  0.3 * (CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 1 THEN 1.0 WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 THEN 0.5 ELSE 0.0 END)
  + 0.25 * least(c1 / 3.0, 1.0)
  + 0.25 * (CASE WHEN amount > 10000 THEN 1.0 WHEN amount > 5000 THEN 0.5 ELSE 0.0 END)
  + 0.2 * (CASE WHEN hashed_buyer_email = hashed_consumer_email AND hashed_buyer_phone = hashed_consumer_phone THEN 0.0 ELSE 1.0 END) AS risk_score
  FROM c)
SELECT payment_id, risk_score, CASE WHEN risk_score >= 0.5 THEN 1 ELSE 0 END AS flagged FROM r
