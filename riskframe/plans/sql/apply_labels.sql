SELECT e.* REPLACE (coalesce(n.label, e.label) AS label)
FROM transaction_events e LEFT JOIN (
  SELECT transaction_id, arg_max(label, (received_at, notice_id)) AS label FROM label_notices
  WHERE label IN (0, 1) AND epoch_us(received_at) <= epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') GROUP BY transaction_id
) n USING (transaction_id)
