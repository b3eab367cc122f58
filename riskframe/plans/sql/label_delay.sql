WITH decided AS (SELECT transaction_id, min(decided_at) AS decided_at FROM model_decisions WHERE decided_at IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(range(1, 15))::INTEGER AS days),
seen AS (
  SELECT y.days, d.transaction_id,
    exists(SELECT 1 FROM label_notices n WHERE n.transaction_id = d.transaction_id AND n.received_at <= d.decided_at + to_days(y.days)) AS labelled,
    exists(SELECT 1 FROM label_notices n WHERE n.transaction_id = d.transaction_id AND n.label = 1 AND n.received_at <= d.decided_at + to_days(y.days)) AS charged
  FROM days y JOIN decided d ON epoch_us(d.decided_at) <= epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - y.days * 86400000000
)
SELECT y.days, count(s.transaction_id) AS transactions, coalesce(sum(s.labelled::INTEGER), 0)::BIGINT AS labelled,
  sum(s.labelled::INTEGER) / nullif(count(s.transaction_id), 0) AS labelled_share, coalesce(sum(s.charged::INTEGER), 0)::BIGINT AS chargebacks
FROM days y LEFT JOIN seen s USING (days) GROUP BY y.days
