WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), a AS (SELECT coalesce(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END, (SELECT median(CASE WHEN isnan(consumer_age) THEN NULL ELSE consumer_age END) FROM p)) AS age, coalesce(fraud_flag, 0) AS y FROM p),
e AS (SELECT list_sort(list_distinct(quantile_cont(age, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS e FROM a),
b AS (SELECT age, y, e, least(len(list_filter(e[2:], lambda x: age > x)), greatest(len(e) - 2, 0)) AS bin FROM a, e)
SELECT bin::INTEGER AS bin, e[bin + 1]::DOUBLE AS lo, e[bin + 2]::DOUBLE AS hi, count(*)::BIGINT AS payments, avg(y) AS fraud_rate
FROM b GROUP BY bin, e
