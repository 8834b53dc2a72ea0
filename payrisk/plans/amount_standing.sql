WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), st AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd, count(amount) AS n FROM p),
r AS (SELECT payment_id, amount,
        (rank() OVER (ORDER BY amount) - 1) AS b,
        count(*) OVER (PARTITION BY amount) AS e
      FROM p WHERE amount IS NOT NULL)
SELECT p.payment_id,
  CASE WHEN st.sd > 0 THEN (p.amount - st.m) / st.sd END AS amount_zscore,
  (r.b + (r.e + 1) / 2.0) / st.n AS amount_percentile
FROM p CROSS JOIN st LEFT JOIN r ON r.payment_id = p.payment_id
