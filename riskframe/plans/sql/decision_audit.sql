WITH known AS (SELECT DISTINCT ON (model_name, model_version) model_name, model_version, feature_schema_version, data_sha256 FROM risk_models),
judged AS (
  SELECT d.*, m.model_name IS NOT NULL AS registered, m.feature_schema_version, m.data_sha256,
    (SELECT arg_max(p.model_version, p.promoted_at) FROM model_promotions p WHERE p.model_name = d.model_name AND p.promoted_at <= d.decided_at) AS champion_version,
    (SELECT arg_max(p.threshold, p.promoted_at) FROM model_promotions p WHERE p.model_name = d.model_name AND p.promoted_at <= d.decided_at) AS threshold
  FROM model_decisions d LEFT JOIN known m ON m.model_name = d.model_name AND m.model_version = d.model_version
)
SELECT request_id, model_name, model_version, decided_at, decision, feature_schema_version, data_sha256, champion_version, threshold,
  CASE WHEN NOT registered THEN 'unregistered'
    WHEN decided_at IS NULL THEN 'no_time'
    WHEN champion_version IS DISTINCT FROM model_version THEN 'not_champion'
    WHEN isnan(risk_score) THEN 'wrong_decision'
    WHEN decision = 'review' AND risk_score >= threshold - 0.0000005 THEN 'ok'
    WHEN decision = 'approve' AND (risk_score < threshold OR risk_score <= threshold + 0.0000005) THEN 'ok'
    ELSE 'wrong_decision' END AS finding
FROM judged
