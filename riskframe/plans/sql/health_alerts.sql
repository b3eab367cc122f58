-- Down and not-ready runs per instance and service-wide gaps, each held for two minutes, up to the end
-- of the latest probe day.
WITH b AS (
    SELECT ((floor(max(epoch_us(probed_at)) / 86400000000) + 1) * 86400000000)::BIGINT AS as_of FROM health_probes
),
p AS (
    SELECT instance, epoch_us(probed_at) AS t,
           CASE WHEN NOT up THEN 'api_down' WHEN up AND model_ready = false THEN 'model_not_ready' END AS state
    FROM health_probes, b WHERE epoch_us(probed_at) <= b.as_of
),
m AS (
    SELECT *, lead(t) OVER (PARTITION BY instance ORDER BY t) AS next_t,
           CASE WHEN lag(state) OVER (PARTITION BY instance ORDER BY t) IS NOT DISTINCT FROM state THEN 0 ELSE 1 END AS new_run
    FROM p
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY instance ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM m),
runs AS (
    SELECT state AS alert, instance, min(t) AS s,
           CASE WHEN count(*) FILTER (WHERE next_t IS NULL) > 0 THEN NULL ELSE max(next_t) END AS e
    FROM r WHERE state IS NOT NULL GROUP BY state, instance, run
),
fired AS (SELECT alert, instance, s, e FROM runs, b WHERE coalesce(e, b.as_of) - s >= 120000000),
pts AS (SELECT DISTINCT epoch_us(probed_at) AS t FROM health_probes, b WHERE epoch_us(probed_at) <= b.as_of),
g AS (SELECT t AS s, lead(t) OVER (ORDER BY t) AS e FROM pts),
absent AS (SELECT 'api_absent' AS alert, NULL::VARCHAR AS instance, s, e FROM g WHERE e - s > 120000000)
SELECT alert, instance, make_timestamp(s) AS started_at, make_timestamp(e) AS ended_at,
       make_timestamp(s + 120000000) AS fired_at
FROM (SELECT * FROM fired UNION ALL SELECT * FROM absent)
