WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), q AS (SELECT quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.75) AS p75 FROM p),
h AS (SELECT payment_id, (CASE WHEN amount > p95 THEN 2 ELSE 0 END
        + CASE WHEN (epoch_us(adjusted_pmt_created_at) - epoch_us(adjusted_acc_created_at)) / 3600000000.0 < 24 AND amount > p75 THEN 3 ELSE 0 END)::INTEGER AS heuristic_score FROM p, q),
c AS (SELECT quantile_cont(heuristic_score, 0.85) AS cut FROM h)
SELECT payment_id, heuristic_score, CASE WHEN heuristic_score >= cut THEN 1 ELSE 0 END AS weak_label FROM h, c
