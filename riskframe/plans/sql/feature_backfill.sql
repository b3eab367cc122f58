-- Versioned feature rows of the distinct stored events that keep the stored checks.
WITH ev AS (
    SELECT DISTINCT * FROM transaction_events
    WHERE transaction_id IS NOT NULL AND customer_token IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
      AND currency IS NOT NULL AND merchant_category IS NOT NULL AND country IS NOT NULL
      AND device_trust_score IS NOT NULL AND account_age_days IS NOT NULL AND is_new_device IS NOT NULL
      AND velocity_1h IS NOT NULL AND distance_km IS NOT NULL AND chargeback_history IS NOT NULL
      AND created_at IS NOT NULL AND amount > 0 AND device_trust_score >= 0 AND device_trust_score <= 1
      AND NOT isnan(device_trust_score) AND account_age_days >= 0 AND velocity_1h >= 0 AND distance_km >= 0
      AND NOT isnan(distance_km) AND chargeback_history >= 0 AND (label IS NULL OR label IN (0, 1))
),
feat AS (
    SELECT transaction_id, customer_token, label, event_time, [
        ln(1 + amount::DOUBLE), device_trust_score, least(account_age_days::DOUBLE / 365.0::DOUBLE, 20.0::DOUBLE),
        sin(2 * pi() * h::DOUBLE / 24.0::DOUBLE), cos(2 * pi() * h::DOUBLE / 24.0::DOUBLE),
        least(velocity_1h::DOUBLE / 20.0::DOUBLE, 10.0::DOUBLE), least(distance_km / 100.0::DOUBLE, 100.0::DOUBLE),
        least(chargeback_history::DOUBLE, 20.0::DOUBLE), is_new_device::INTEGER::DOUBLE,
        (merchant_category = 'grocery')::INTEGER::DOUBLE, (merchant_category = 'electronics')::INTEGER::DOUBLE,
        (merchant_category = 'travel')::INTEGER::DOUBLE, (merchant_category = 'gaming')::INTEGER::DOUBLE,
        (merchant_category = 'fashion')::INTEGER::DOUBLE, (merchant_category = 'utilities')::INTEGER::DOUBLE,
        (country = 'PL')::INTEGER::DOUBLE, (country = 'DE')::INTEGER::DOUBLE, (country = 'FR')::INTEGER::DOUBLE,
        (country = 'GB')::INTEGER::DOUBLE, (country = 'US')::INTEGER::DOUBLE, (country = 'ES')::INTEGER::DOUBLE,
        (country = 'IT')::INTEGER::DOUBLE, (currency = 'PLN')::INTEGER::DOUBLE, (currency = 'EUR')::INTEGER::DOUBLE,
        (currency = 'GBP')::INTEGER::DOUBLE, (currency = 'USD')::INTEGER::DOUBLE] AS f,
        CASE WHEN event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN 'reference'
             WHEN event_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'current' END AS win
    FROM (SELECT *, (floor(epoch_us(event_time) / 3600000000)::BIGINT % 24) AS h FROM ev)
)
SELECT transaction_id, customer_token,
       CAST(to_timestamp(floor(epoch_us(event_time) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       f AS features, label::DOUBLE AS label, 'transaction-risk-v1' AS feature_schema_version
FROM feat
