-- Every decision paired with every labelled event of its transaction from the last seven days.
WITH clock AS (
    SELECT (floor(max(epoch_us(event_time)) / 86400000000) + 1) * 86400000000 AS as_of_us FROM transaction_events
)
SELECT d.request_id, d.transaction_id, d.model_name, d.model_version, d.risk_score, d.decision, d.decided_at,
       e.event_time, e.label
FROM model_decisions d
JOIN transaction_events e ON d.transaction_id = e.transaction_id, clock
WHERE e.label IS NOT NULL AND epoch_us(e.event_time) >= clock.as_of_us - 7 * 86400000000
