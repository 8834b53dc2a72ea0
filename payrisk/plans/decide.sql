WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), v AS (
  SELECT a.*,
    (SELECT count(*) FROM p b WHERE b.hashed_consumer_id = a.hashed_consumer_id
       AND b.adjusted_pmt_created_at >= a.adjusted_pmt_created_at - INTERVAL 1 HOUR
       AND b.adjusted_pmt_created_at < a.adjusted_pmt_created_at) AS c1
  FROM p a),
r AS (
  SELECT *, list_filter([
      CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 AND amount > 10000 THEN 'New Account High Amount' END,
      CASE WHEN hashed_consumer_id IS NOT NULL AND c1 > 3 THEN 'High Transaction Velocity' END,
      CASE WHEN coalesce(hashed_buyer_email = hashed_consumer_email, false) AND coalesce(hashed_buyer_phone = hashed_consumer_phone, false)
           THEN NULL ELSE 'Identity Mismatch' END], lambda x: x IS NOT NULL) AS violations
  FROM v),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1)
SELECT r.payment_id, s.fraud_probability, len(r.violations)::INTEGER AS violation_count,
  CASE WHEN s.fraud_probability >= 0.7 OR len(r.violations) > 0 THEN 'reject' ELSE 'accept' END AS decision
FROM r JOIN s USING (payment_id)
