WITH e AS (SELECT DISTINCT * FROM transaction_events),
stored AS (SELECT DISTINCT customer_token, transaction_id, event_time FROM transaction_events),
last_notice AS (
  SELECT q.customer_token, q.event_time, s.transaction_id, arg_max(n.label, (n.received_at, n.notice_id)) AS label
  FROM (SELECT DISTINCT customer_token, event_time FROM stored) q
  JOIN (SELECT customer_token, transaction_id, min(event_time) AS event_time FROM stored GROUP BY ALL) s
    ON s.customer_token = q.customer_token AND s.event_time < q.event_time
  JOIN label_notices n ON n.transaction_id = s.transaction_id AND n.received_at < q.event_time
  GROUP BY ALL
),
velocity AS (
  SELECT q.customer_token, q.transaction_id, q.event_time, count(DISTINCT s.transaction_id) AS n
  FROM stored q JOIN stored s ON s.customer_token = q.customer_token AND s.transaction_id <> q.transaction_id
    AND s.event_time < q.event_time AND s.event_time >= q.event_time - INTERVAL 1 HOUR
  GROUP BY ALL
),
known AS (
  SELECT q.customer_token, q.transaction_id, q.event_time, count(*) AS n
  FROM stored q JOIN last_notice l ON l.customer_token = q.customer_token AND l.event_time = q.event_time
    AND l.transaction_id <> q.transaction_id AND l.label = 1
  GROUP BY ALL
)
SELECT e.transaction_id, e.customer_token, e.event_time,
  e.velocity_1h, coalesce(v.n, 0) AS velocity_computed, e.velocity_1h = coalesce(v.n, 0) AS velocity_matches,
  e.chargeback_history, coalesce(k.n, 0) AS chargebacks_computed, e.chargeback_history = coalesce(k.n, 0) AS chargebacks_match
FROM e
LEFT JOIN velocity v USING (customer_token, transaction_id, event_time)
LEFT JOIN known k USING (customer_token, transaction_id, event_time)
