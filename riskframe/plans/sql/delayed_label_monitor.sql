-- Per model version: labelled decisions, review hit rate and observed fraud rate over events of the
-- seven days before the end of the latest event day.
WITH clock AS (
    SELECT (floor(max(epoch_us(event_time)) / 86400000000) + 1) * 86400000000 AS as_of_us FROM transaction_events
)
SELECT d.model_version,
       count(*) AS labeled_decisions,
       avg(CASE WHEN d.decision = 'review' AND e.label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS review_hit_rate,
       avg(CASE WHEN e.label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS observed_fraud_rate
FROM model_decisions d
JOIN transaction_events e USING (transaction_id), clock
WHERE e.label IS NOT NULL AND epoch_us(e.event_time) >= clock.as_of_us - 7 * 86400000000
GROUP BY d.model_version
ORDER BY d.model_version
