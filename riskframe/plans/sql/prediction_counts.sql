-- Predictions per decision and model version, plus the total row.
SELECT decision, model_version, count(*) AS predictions
FROM model_decisions
GROUP BY GROUPING SETS ((decision, model_version), ())
