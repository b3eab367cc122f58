-- Landed rows as text exactly as stored (null fields as ''), with file and line.
SELECT coalesce(transaction_id, '') AS transaction_id, coalesce(customer_id, '') AS customer_id,
       coalesce(event_time, '') AS event_time, coalesce(amount, '') AS amount, coalesce(currency, '') AS currency,
       coalesce(merchant_category, '') AS merchant_category, coalesce(country, '') AS country,
       coalesce(device_trust_score, '') AS device_trust_score, coalesce(account_age_days, '') AS account_age_days,
       coalesce(is_new_device, '') AS is_new_device, coalesce(velocity_1h, '') AS velocity_1h,
       coalesce(distance_km, '') AS distance_km, coalesce(chargeback_history, '') AS chargeback_history,
       coalesce(is_fraud, '') AS is_fraud, source_file, line_no
FROM raw_transactions
