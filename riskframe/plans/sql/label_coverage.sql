-- Labelled share of stored events and of decisions per UTC event date.
WITH dated AS (
    SELECT transaction_id, label,
           CAST(to_timestamp(floor(epoch_us(event_time) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date
    FROM transaction_events
),
per_date AS (
    SELECT event_date, count(*) AS events, count(label) AS labelled_events,
           count(*) FILTER (WHERE label = 1) AS fraud_events
    FROM dated GROUP BY event_date
),
ids AS (
    SELECT event_date, transaction_id, bool_or(label IS NOT NULL) AS has_label FROM dated GROUP BY 1, 2
),
decided AS (
    SELECT i.event_date, count(*) AS decisions, count(*) FILTER (WHERE i.has_label) AS labelled_decisions
    FROM model_decisions d JOIN ids i USING (transaction_id) GROUP BY 1
)
SELECT p.event_date, p.events, p.labelled_events, p.labelled_events / p.events AS labelled_share, p.fraud_events,
       coalesce(c.decisions, 0) AS decisions, coalesce(c.labelled_decisions, 0) AS labelled_decisions
FROM per_date p LEFT JOIN decided c USING (event_date)
