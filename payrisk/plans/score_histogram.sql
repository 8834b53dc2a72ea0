WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)), r AS (SELECT min(fraud_probability) AS lo, max(fraud_probability) AS hi FROM sp),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((fraud_probability - lo) / (hi - lo) * 50), 49) END::INTEGER AS bin,
        coalesce(fraud_flag, 0)::INTEGER AS label, lo, hi FROM sp, r)
SELECT bin, label, lo + bin * (hi - lo) / 50 AS bin_lo, lo + (bin + 1) * (hi - lo) / 50 AS bin_hi, count(*)::BIGINT AS payments
FROM b GROUP BY bin, label, lo, hi
