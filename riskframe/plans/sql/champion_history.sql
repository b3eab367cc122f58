-- Champion intervals per model, with rollbacks marked.
WITH p AS (
    SELECT p.model_name, p.model_version, p.threshold, p.promoted_at, r.registered_at
    FROM model_promotions p
    LEFT JOIN (SELECT DISTINCT model_name, model_version, registered_at FROM risk_models) r
      USING (model_name, model_version)
)
SELECT model_name, model_version, threshold, promoted_at AS valid_from,
       lead(promoted_at) OVER w AS valid_to,
       coalesce(registered_at < lag(registered_at) OVER w, false) AS is_rollback,
       registered_at IS NOT NULL AS registered
FROM p
WINDOW w AS (PARTITION BY model_name ORDER BY promoted_at)
