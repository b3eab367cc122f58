-- Silences of at least 30 minutes between consecutive decision times, from the start of the first
-- decision day to the end of the last.
WITH b AS (
    SELECT (floor(min(epoch_us(decided_at)) / 86400000000) * 86400000000)::BIGINT AS s,
           ((floor(max(epoch_us(decided_at)) / 86400000000) + 1) * 86400000000)::BIGINT AS e
    FROM model_decisions
),
p AS (
    SELECT DISTINCT t FROM (
        SELECT epoch_us(decided_at) AS t FROM model_decisions, b
        WHERE decided_at IS NOT NULL AND epoch_us(decided_at) BETWEEN b.s AND b.e
        UNION ALL SELECT s FROM b UNION ALL SELECT e FROM b)
),
g AS (SELECT t AS t1, lead(t) OVER (ORDER BY t) AS t2 FROM p)
SELECT make_timestamp(t1) AS silent_from, make_timestamp(t1 + 1800000000) AS alert_at,
       CASE WHEN t2 = (SELECT e FROM b) THEN NULL ELSE make_timestamp(t2) END AS resolved_at
FROM g WHERE t2 - t1 >= 1800000000
