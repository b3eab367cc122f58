-- Confusion counts and metrics at threshold 0.5 with the rank-sum AUC.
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
, c AS (
    SELECT count(*) FILTER (WHERE risk_score >= 0.5 AND label = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE risk_score >= 0.5 AND label = 0)::DOUBLE AS fp,
           count(*) FILTER (WHERE risk_score < 0.5 AND label = 0)::DOUBLE AS tn,
           count(*) FILTER (WHERE risk_score < 0.5 AND label = 1)::DOUBLE AS fn,
           count(*) AS n,
           CASE WHEN count(*) FILTER (WHERE label = 1) = 0 OR count(*) FILTER (WHERE label = 0) = 0 THEN 0.5
                ELSE (sum(grank) FILTER (WHERE label = 1)
                      - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                     / (count(*) FILTER (WHERE label = 1)::DOUBLE * count(*) FILTER (WHERE label = 0)) END AS auc
    FROM ranked
),
m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM c
)
SELECT tp AS true_positive, fp AS false_positive, tn AS true_negative, fn AS false_negative,
       CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1, auc AS roc_auc
FROM m
