-- Live AUC and recall per model version against the metrics recorded at training.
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
, live AS (
    SELECT model_version, count(*) AS pairs,
           CASE WHEN count(*) FILTER (WHERE label = 1) = 0 OR count(*) FILTER (WHERE label = 0) = 0 THEN 0.5
                ELSE (sum(vrank) FILTER (WHERE label = 1)
                      - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                     / (count(*) FILTER (WHERE label = 1)::DOUBLE * count(*) FILTER (WHERE label = 0)) END AS current_roc_auc,
           CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 0.0
                ELSE count(*) FILTER (WHERE decision = 'review' AND label = 1)::DOUBLE / count(*) FILTER (WHERE label = 1) END
               AS current_recall
    FROM ranked GROUP BY model_version
),
base AS (
    SELECT model_version, any_value(coalesce(metrics['roc_auc'], 0.0)) AS baseline_roc_auc,
           any_value(coalesce(metrics['recall'], 0.0)) AS baseline_recall
    FROM risk_models GROUP BY model_version
)
SELECT l.model_version, l.pairs, coalesce(b.baseline_roc_auc, 0.0) AS baseline_roc_auc, l.current_roc_auc,
       coalesce(b.baseline_recall, 0.0) AS baseline_recall, l.current_recall,
       CASE WHEN coalesce(b.baseline_roc_auc, 0.0) - l.current_roc_auc >= 0.05
                 OR coalesce(b.baseline_recall, 0.0) - l.current_recall >= 0.10 THEN 'critical'
            WHEN coalesce(b.baseline_roc_auc, 0.0) - l.current_roc_auc > 0
                 OR coalesce(b.baseline_recall, 0.0) - l.current_recall > 0 THEN 'warning'
            ELSE 'stable' END AS status
FROM live l LEFT JOIN base b USING (model_version)
