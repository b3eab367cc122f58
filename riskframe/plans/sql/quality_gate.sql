-- Pass or fail each registered candidate on its recorded AUC and recall.
WITH m AS (
    SELECT DISTINCT model_name, model_version,
           coalesce(metrics['roc_auc'], 0.0) AS roc_auc, coalesce(metrics['recall'], 0.0) AS recall
    FROM risk_models
),
f AS (
    SELECT *, list_filter([CASE WHEN roc_auc < 0.65 THEN printf('roc_auc=%.4f < %.4f', roc_auc, 0.65) END,
                           CASE WHEN recall < 0.25 THEN printf('recall=%.4f < %.4f', recall, 0.25) END],
                          lambda x: x IS NOT NULL) AS failures
    FROM m
)
SELECT model_name, model_version, roc_auc, recall, len(failures) = 0 AS passed, failures,
       array_to_string(failures, '; ') AS message
FROM f
