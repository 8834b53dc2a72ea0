WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
),
s AS (
  SELECT payment_id, fraud_probability FROM payment_scores
  WHERE fraud_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
),
sp AS (SELECT p.*, s.fraud_probability FROM p JOIN s USING (payment_id)),
b AS (SELECT * FROM sp WHERE adjusted_pmt_created_at >= TIMESTAMP '2025-03-01 00:00:00' AND adjusted_pmt_created_at < TIMESTAMP '2025-03-29 00:00:00'),
c AS (SELECT count(*) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 0) AS tn,
             count(*) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 0) AS fp,
             count(*) FILTER (WHERE fraud_probability < 0.5 AND coalesce(fraud_flag, 0) = 1) AS fn,
             count(*) FILTER (WHERE fraud_probability >= 0.5 AND coalesce(fraud_flag, 0) = 1) AS tp FROM b),
m AS (SELECT *, CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp) / (tp + fp) END AS pr, CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp) / (tp + fn) END AS rc FROM c),
g AS (SELECT fraud_probability AS s, sum(coalesce(fraud_flag, 0)) AS pos, count(*) - sum(coalesce(fraud_flag, 0)) AS neg FROM b GROUP BY 1),
cu AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
        sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g),
pts AS (SELECT s, CASE WHEN N > 0 THEN fp / N END AS x, CASE WHEN P > 0 THEN tp / P END AS y,
          tp / (tp + fp) AS pr, P, N FROM cu),
seg AS (SELECT x, y, pr, coalesce(lag(x) OVER (ORDER BY s DESC), 0) AS px, coalesce(lag(y) OVER (ORDER BY s DESC), 0) AS py,
          coalesce(lag(pr) OVER (ORDER BY s DESC), 1.0) AS ppr, P, N FROM pts),
a AS (SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum((x - px) * (y + py) / 2) END AS auc_roc,
             CASE WHEN max(P) > 0 THEN sum((y - py) * (pr + ppr) / 2) END AS auc_pr FROM seg)
SELECT TIMESTAMP '2025-03-01 00:00:00' AS run_start, (tp + fp + tn + fn)::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp,
  tn::BIGINT AS tn, fn::BIGINT AS fn, CASE WHEN (tp + fp + tn + fn) = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy, pr AS precision, rc AS recall,
  CASE WHEN (pr + rc) = 0 THEN 0.0 ELSE (2 * pr * rc) / (pr + rc) END AS f1_score, CASE WHEN (fp + tn) = 0 THEN 0.0 ELSE (fp) / (fp + tn) END AS false_positive_rate, auc_roc, auc_pr
FROM m, a
