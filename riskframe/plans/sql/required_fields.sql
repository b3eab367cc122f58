-- Absent required transaction keys of every broker message whose value is one JSON object.
WITH obj AS (
    SELECT topic, "partition", "offset", try(decode(value)) AS txt FROM event_messages WHERE value IS NOT NULL
),
k AS (
    SELECT topic, "partition", "offset", json_keys(txt) AS keys FROM obj WHERE coalesce(try(json_type(txt)) = 'OBJECT', false)
),
m AS (
    SELECT topic, "partition", "offset",
           list_sort(list_filter(['account_age_days', 'amount', 'chargeback_history', 'country', 'currency',
                                  'customer_id', 'device_trust_score', 'distance_km', 'event_time', 'is_new_device',
                                  'merchant_category', 'transaction_id', 'velocity_1h'],
                                 lambda x: NOT list_contains(keys, x))) AS missing
    FROM k
)
SELECT topic, "partition", "offset", missing,
       CASE WHEN len(missing) > 0 THEN 'Missing fields: ' || array_to_string(missing, ', ') END AS error
FROM m
