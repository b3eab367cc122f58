-- Cumulative latency buckets per method and path, with the +Infinity bucket, sum and count.
WITH bounds AS (
    SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   'Infinity'::DOUBLE]) AS le
)
SELECT r.method, r.path, b.le,
       count(*) FILTER (WHERE r.duration_s <= b.le) AS bucket_count,
       sum(r.duration_s) AS duration_sum,
       count(*) AS duration_count
FROM request_log r, bounds b
GROUP BY r.method, r.path, b.le
