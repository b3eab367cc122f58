-- Key, not-null and check violations of the stored events and decisions.
WITH e AS (SELECT * FROM transaction_events), d AS (SELECT * FROM model_decisions)
SELECT 'transaction_events' AS table_name, 'duplicate_transaction_id' AS rule,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM e WHERE transaction_id IS NOT NULL
                                     GROUP BY transaction_id HAVING count(*) > 1)), 0)::BIGINT AS violations
UNION ALL SELECT 'transaction_events', 'not_null_' || c, n FROM (
    SELECT unnest(['transaction_id', 'customer_token', 'event_time', 'amount', 'currency', 'merchant_category',
                   'country', 'device_trust_score', 'account_age_days', 'is_new_device', 'velocity_1h',
                   'distance_km', 'chargeback_history', 'created_at']) AS c,
           unnest([count(*) - count(transaction_id), count(*) - count(customer_token), count(*) - count(event_time),
                   count(*) - count(amount), count(*) - count(currency), count(*) - count(merchant_category),
                   count(*) - count(country), count(*) - count(device_trust_score),
                   count(*) - count(account_age_days), count(*) - count(is_new_device),
                   count(*) - count(velocity_1h), count(*) - count(distance_km),
                   count(*) - count(chargeback_history), count(*) - count(created_at)]) AS n
    FROM e)
UNION ALL SELECT 'transaction_events', 'amount_positive', count(*) FILTER (WHERE amount <= 0) FROM e
UNION ALL SELECT 'transaction_events', 'device_trust_score_range',
       count(*) FILTER (WHERE device_trust_score < 0 OR device_trust_score > 1 OR isnan(device_trust_score)) FROM e
UNION ALL SELECT 'transaction_events', 'non_negative_account_age_days', count(*) FILTER (WHERE account_age_days < 0) FROM e
UNION ALL SELECT 'transaction_events', 'non_negative_velocity_1h', count(*) FILTER (WHERE velocity_1h < 0) FROM e
UNION ALL SELECT 'transaction_events', 'non_negative_distance_km',
       count(*) FILTER (WHERE distance_km < 0 OR isnan(distance_km)) FROM e
UNION ALL SELECT 'transaction_events', 'non_negative_chargeback_history', count(*) FILTER (WHERE chargeback_history < 0) FROM e
UNION ALL SELECT 'transaction_events', 'label_values', count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1)) FROM e
UNION ALL SELECT 'model_decisions', 'duplicate_request_id',
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM d WHERE request_id IS NOT NULL
                                     GROUP BY request_id HAVING count(*) > 1)), 0)::BIGINT
UNION ALL SELECT 'model_decisions', 'not_null_' || c, n FROM (
    SELECT unnest(['request_id', 'transaction_id', 'model_name', 'model_version', 'risk_score', 'decision',
                   'decided_at']) AS c,
           unnest([count(*) - count(request_id), count(*) - count(transaction_id), count(*) - count(model_name),
                   count(*) - count(model_version), count(*) - count(risk_score), count(*) - count(decision),
                   count(*) - count(decided_at)]) AS n
    FROM d)
UNION ALL SELECT 'model_decisions', 'risk_score_range',
       count(*) FILTER (WHERE risk_score < 0 OR risk_score > 1 OR isnan(risk_score)) FROM d
UNION ALL SELECT 'model_decisions', 'decision_values',
       count(*) FILTER (WHERE decision IS NOT NULL AND decision NOT IN ('approve', 'review')) FROM d
