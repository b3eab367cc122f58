-- PSI of categorical columns with one bin per stored value between the two halves of March 2026.
WITH tagged AS (
    SELECT CASE WHEN event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 'reference'
                WHEN event_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'current' END AS win,
           currency, merchant_category, country, CAST(is_new_device AS VARCHAR) AS is_new_device
    FROM transaction_events
),
w AS (SELECT * FROM tagged WHERE win IS NOT NULL),
long AS (
    SELECT win, 'currency' AS "column", currency AS value FROM w
    UNION ALL SELECT win, 'merchant_category', merchant_category FROM w
    UNION ALL SELECT win, 'country', country FROM w
    UNION ALL SELECT win, 'is_new_device', is_new_device FROM w
),
totals AS (
    SELECT count(*) FILTER (WHERE win = 'reference') AS rn, count(*) FILTER (WHERE win = 'current') AS cn FROM w
),
counts AS (
    SELECT "column", value, count(*) FILTER (WHERE win = 'reference') AS rc, count(*) FILTER (WHERE win = 'current') AS cc
    FROM long GROUP BY "column", value
),
shares AS (
    SELECT "column", greatest(rc / rn, 1e-6) AS r, greatest(cc / cn, 1e-6) AS c FROM counts, totals
)
SELECT "column", count(*)::INTEGER AS "values", sum((c - r) * ln(c / r)) AS psi,
       CASE WHEN sum((c - r) * ln(c / r)) >= 0.25 THEN 'critical'
            WHEN sum((c - r) * ln(c / r)) >= 0.10 THEN 'warning' ELSE 'stable' END AS status
FROM shares GROUP BY "column"
