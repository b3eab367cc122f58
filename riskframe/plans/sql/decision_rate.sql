-- Decisions per second by class over 5-minute windows sliding by one minute.
WITH d AS (SELECT decision, epoch_us(decided_at) AS t FROM model_decisions WHERE decided_at IS NOT NULL),
w AS (SELECT decision, ((floor(t / 60000000) - k) * 60000000)::BIGINT AS s FROM d, range(5) r(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end, decision,
       count(*) AS decisions, count(*) / 300.0 AS rate
FROM w GROUP BY s, decision
