-- Rank-sum AUC of stored scores against late labels, ties ordered by transaction then request.
WITH clock AS (
    SELECT (floor(max(epoch_us(event_time)) / 86400000000) + 1) * 86400000000 AS as_of_us FROM transaction_events
),
pairs AS (
    SELECT d.request_id, d.transaction_id, d.model_version, d.risk_score, d.decision, e.label
    FROM model_decisions d JOIN transaction_events e ON d.transaction_id = e.transaction_id, clock
    WHERE e.label IN (0, 1) AND epoch_us(e.event_time) >= clock.as_of_us - 7 * 86400000000
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY risk_score, transaction_id, request_id) AS vrank,
           row_number() OVER (ORDER BY risk_score, transaction_id, request_id) AS grank
    FROM pairs
)
SELECT count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 1) = 0 OR count(*) FILTER (WHERE label = 0) = 0 THEN 0.5
            ELSE (sum(grank) FILTER (WHERE label = 1)
                  - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                 / (count(*) FILTER (WHERE label = 1)::DOUBLE * count(*) FILTER (WHERE label = 0)) END AS roc_auc
FROM ranked
