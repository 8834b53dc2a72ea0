WITH RECURSIVE p AS (
  SELECT DISTINCT ON (payment_id) * FROM payments WHERE hashed_consumer_id IS NOT NULL
), used AS (
  SELECT hashed_consumer_id AS c, 'e' AS kind, hashed_consumer_email AS v FROM p
  UNION SELECT hashed_consumer_id, 'e', hashed_buyer_email FROM p
  UNION SELECT hashed_consumer_id, 'p', hashed_consumer_phone FROM p
  UNION SELECT hashed_consumer_id, 'p', hashed_buyer_phone FROM p
  UNION SELECT hashed_consumer_id, 'd', device_fingerprint FROM p JOIN checkout_events USING (payment_id)
), links AS (
  SELECT DISTINCT x.c AS a, y.c AS b FROM used x JOIN used y ON x.kind = y.kind AND x.v = y.v WHERE x.v <> ''
), reach AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), member AS (
  SELECT a AS hashed_consumer_id, min(b) AS group_id FROM reach GROUP BY a HAVING count(*) > 1
)
SELECT hashed_consumer_id, group_id, accounts, payments, frauds
FROM member JOIN (
  SELECT group_id, count(DISTINCT hashed_consumer_id) AS accounts, count(*) AS payments, sum(coalesce(fraud_flag, 0)) AS frauds
  FROM member JOIN p USING (hashed_consumer_id) GROUP BY group_id
) USING (group_id)
