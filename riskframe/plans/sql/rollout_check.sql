WITH p AS (SELECT *, lag(model_version) OVER (PARTITION BY model_name ORDER BY promoted_at) AS previous_version FROM model_promotions),
sides AS (
  SELECT model_name, promoted_at, 'before' AS side, previous_version AS version, promoted_at - INTERVAL 24 HOURS AS since, promoted_at AS until FROM p
  UNION ALL SELECT model_name, promoted_at, 'after', model_version, promoted_at, promoted_at + INTERVAL 24 HOURS FROM p
),
bounds AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]::DOUBLE[]) AS le, unnest([0.0, 0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5]::DOUBLE[]) AS low),
served AS (
  SELECT s.model_name, s.promoted_at, s.side, l.duration_s FROM sides s JOIN prediction_log l
    ON l.model_name = s.model_name AND l.model_version = s.version AND l.predicted_at >= s.since AND l.predicted_at < s.until
),
totals AS (SELECT model_name, promoted_at, side, count(*) AS n FROM served GROUP BY ALL),
reached AS (
  SELECT t.*, b.le, b.low, (SELECT count(*) FROM served v WHERE v.model_name = t.model_name AND v.promoted_at = t.promoted_at AND v.side = t.side AND v.duration_s <= b.le) AS upto,
    (SELECT count(*) FROM served v WHERE v.model_name = t.model_name AND v.promoted_at = t.promoted_at AND v.side = t.side AND v.duration_s <= b.low AND b.low > 0) AS below
  FROM totals t, bounds b
),
latency AS (
  SELECT model_name, promoted_at, side, n,
    coalesce(arg_min(low + (le - low) * (0.95 * n - below) / (upto - below), le) FILTER (upto >= 0.95 * n), 10.0) AS p95
  FROM reached GROUP BY ALL
),
reviewed AS (
  SELECT s.model_name, s.promoted_at, s.side, avg(CASE WHEN d.decision = 'review' THEN 1.0 ELSE 0.0 END) AS share FROM sides s JOIN model_decisions d
    ON d.model_name = s.model_name AND d.model_version = s.version AND d.decided_at >= s.since AND d.decided_at < s.until GROUP BY ALL
),
failed AS (
  SELECT s.model_name, s.promoted_at, s.side, avg(CASE WHEN r.status_code >= 500 THEN 1.0 ELSE 0.0 END) AS share FROM sides s JOIN request_log r
    ON r.path = '/v1/risk-score' AND r.logged_at >= s.since AND r.logged_at < s.until GROUP BY ALL
)
SELECT p.model_name, p.model_version, p.promoted_at, p.previous_version,
  coalesce(lb.n, 0) AS predictions_before, coalesce(la.n, 0) AS predictions_after, lb.p95 AS p95_seconds_before, la.p95 AS p95_seconds_after,
  rb.share AS review_share_before, ra.share AS review_share_after, fb.share AS error_share_before, fa.share AS error_share_after
FROM p
LEFT JOIN latency lb ON lb.model_name = p.model_name AND lb.promoted_at = p.promoted_at AND lb.side = 'before'
LEFT JOIN latency la ON la.model_name = p.model_name AND la.promoted_at = p.promoted_at AND la.side = 'after'
LEFT JOIN reviewed rb ON rb.model_name = p.model_name AND rb.promoted_at = p.promoted_at AND rb.side = 'before'
LEFT JOIN reviewed ra ON ra.model_name = p.model_name AND ra.promoted_at = p.promoted_at AND ra.side = 'after'
LEFT JOIN failed fb ON fb.model_name = p.model_name AND fb.promoted_at = p.promoted_at AND fb.side = 'before'
LEFT JOIN failed fa ON fa.model_name = p.model_name AND fa.promoted_at = p.promoted_at AND fa.side = 'after'
