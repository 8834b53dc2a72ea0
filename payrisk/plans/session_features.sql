WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM checkout_events
), own AS (
  SELECT payment_id, arg_min(event_id, (event_at, event_id)) AS event_id FROM e WHERE payment_id IS NOT NULL GROUP BY payment_id
), s AS (
  SELECT *, lag(event_at) OVER (PARTITION BY device_fingerprint ORDER BY event_at, event_id) AS before
  FROM e WHERE device_fingerprint IS NOT NULL
), n AS (
  SELECT *, sum(CASE WHEN before IS NULL OR event_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_fingerprint ORDER BY event_at, event_id) AS session
  FROM s
), f AS (
  SELECT o.payment_id, date_diff('microsecond', min(a.event_at), any_value(b.event_at)) / 1e6 AS session_seconds,
         list(a.event_type ORDER BY a.event_at, a.event_id) AS path,
         date_diff('microsecond', max(a.event_at) FILTER (a.event_id <> b.event_id), any_value(b.event_at)) / 1e6 AS seconds_since_step,
         count(DISTINCT a.payment_id) FILTER (a.event_id <> b.event_id) AS prior_payments
  FROM own o JOIN n b USING (event_id)
  JOIN n a ON a.device_fingerprint = b.device_fingerprint AND a.session = b.session AND (a.event_at, a.event_id) <= (b.event_at, b.event_id)
  GROUP BY o.payment_id
)
SELECT p.payment_id, session_seconds, path, seconds_since_step, prior_payments
FROM (SELECT DISTINCT payment_id FROM payments) p LEFT JOIN f USING (payment_id)
