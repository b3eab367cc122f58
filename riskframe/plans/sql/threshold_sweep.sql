-- Live confusion counts, precision, recall and F1 of each model version at thresholds 0.05 to 0.95.
WITH clock AS (
    SELECT (floor(max(epoch_us(event_time)) / 86400000000) + 1) * 86400000000 AS as_of_us FROM transaction_events
),
pairs AS (
    SELECT d.model_version, d.risk_score, e.label
    FROM model_decisions d JOIN transaction_events e ON d.transaction_id = e.transaction_id, clock
    WHERE e.label IN (0, 1) AND epoch_us(e.event_time) >= clock.as_of_us - 7 * 86400000000
),
t AS (SELECT round(0.05 * i, 2)::DOUBLE AS threshold FROM range(1, 20) r(i)),
c AS (
    SELECT p.model_version, t.threshold,
           count(*) FILTER (WHERE p.risk_score >= t.threshold AND p.label = 1) AS true_positive,
           count(*) FILTER (WHERE p.risk_score >= t.threshold AND p.label = 0) AS false_positive,
           count(*) FILTER (WHERE p.risk_score < t.threshold AND p.label = 0) AS true_negative,
           count(*) FILTER (WHERE p.risk_score < t.threshold AND p.label = 1) AS false_negative
    FROM pairs p, t GROUP BY p.model_version, t.threshold
),
m AS (
    SELECT *, CASE WHEN true_positive + false_positive = 0 THEN 0.0
                   ELSE true_positive / (true_positive + false_positive) END AS precision,
              CASE WHEN true_positive + false_negative = 0 THEN 0.0
                   ELSE true_positive / (true_positive + false_negative) END AS recall
    FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
