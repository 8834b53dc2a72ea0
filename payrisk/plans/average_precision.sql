WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)), g AS (SELECT fraud_probability AS s, sum(coalesce(fraud_flag, 0)) AS pos, count(*) - sum(coalesce(fraud_flag, 0)) AS neg FROM sp GROUP BY 1),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
        sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g), pts AS (SELECT s, tp / (tp + fp) AS pr, CASE WHEN P > 0 THEN tp / P END AS rc, P FROM c),
seg AS (SELECT pr, rc, coalesce(lag(rc) OVER (ORDER BY s DESC), 0) AS prc, P FROM pts)
SELECT CASE WHEN max(P) > 0 THEN sum((rc - prc) * pr) END AS average_precision FROM seg
