-- 95th-percentile request latency per 5-minute window, interpolated inside histogram buckets.
WITH bounds AS (
    SELECT * FROM (VALUES (1, 0.005), (2, 0.01), (3, 0.025), (4, 0.05), (5, 0.075), (6, 0.1), (7, 0.25), (8, 0.5),
                          (9, 0.75), (10, 1.0), (11, 2.5), (12, 5.0), (13, 7.5), (14, 10.0)) t(i, le)
),
w AS (
    SELECT (floor(epoch_us(logged_at) / 300000000) * 300000000)::BIGINT AS s, duration_s FROM request_log
),
n AS (SELECT s, count(*) AS n FROM w GROUP BY s),
c AS (
    SELECT w.s, b.i, b.le::DOUBLE AS le, count(*) FILTER (WHERE w.duration_s <= b.le) AS cum
    FROM w, bounds b GROUP BY w.s, b.i, b.le
),
cc AS (
    SELECT c.*, n.n, 0.95 * n.n AS rnk,
           coalesce(lag(cum) OVER (PARTITION BY c.s ORDER BY i), 0) AS prev_cum,
           coalesce(lag(le) OVER (PARTITION BY c.s ORDER BY i), 0.0) AS prev_le
    FROM c JOIN n USING (s)
),
firsts AS (SELECT s, n, min(i) FILTER (WHERE cum >= rnk) AS i FROM cc GROUP BY s, n)
SELECT make_timestamp(f.s) AS window_start, make_timestamp(f.s + 300000000) AS window_end, f.n AS requests,
       CASE WHEN f.i IS NULL THEN 10.0
            ELSE cc.prev_le + (cc.le - cc.prev_le) * (cc.rnk - cc.prev_cum) / (cc.cum - cc.prev_cum) END AS p95_seconds
FROM firsts f LEFT JOIN cc ON cc.s = f.s AND cc.i = f.i
