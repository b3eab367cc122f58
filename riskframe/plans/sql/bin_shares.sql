-- Counts and floored shares of both windows in each feature's quantile bins.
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
    SELECT event_time, [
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
),
names AS (
    SELECT * FROM (VALUES (1, 'log_amount'), (2, 'device_trust_score'), (3, 'account_age_years'), (4, 'hour_sin'),
        (5, 'hour_cos'), (6, 'velocity_1h'), (7, 'distance_100km'), (8, 'chargeback_history'), (9, 'is_new_device'),
        (10, 'merchant_grocery'), (11, 'merchant_electronics'), (12, 'merchant_travel'), (13, 'merchant_gaming'),
        (14, 'merchant_fashion'), (15, 'merchant_utilities'), (16, 'country_PL'), (17, 'country_DE'),
        (18, 'country_FR'), (19, 'country_GB'), (20, 'country_US'), (21, 'country_ES'), (22, 'country_IT'),
        (23, 'currency_PLN'), (24, 'currency_EUR'), (25, 'currency_GBP'), (26, 'currency_USD')) t(position, feature)
),
long AS (
    SELECT f.win, n.feature, n.position, round(f.f[n.position], 9) AS value
    FROM feat f, names n WHERE f.win IS NOT NULL
),
totals AS (
    SELECT count(*) FILTER (WHERE win = 'reference') AS rn, count(*) FILTER (WHERE win = 'current') AS cn
    FROM feat WHERE win IS NOT NULL
),
q AS (
    SELECT feature, position,
           quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qs
    FROM long WHERE win = 'reference' AND value IS NOT NULL GROUP BY feature, position
),
dq AS (
    SELECT feature, position, list_sort(list_distinct(list_transform(qs, lambda x: round(x, 9)))) AS d FROM q
),
edges AS (
    SELECT feature, position,
           CASE WHEN len(d) >= 2 THEN ['-Infinity'::DOUBLE] || d[2:len(d) - 1] || ['Infinity'::DOUBLE] ELSE d END AS e
    FROM dq
),
grid AS (
    SELECT feature, position, unnest(range(0, len(e) - 1)) AS bin, e FROM edges WHERE len(e) >= 2
),
binned AS (
    SELECT l.win, l.feature, l.position, len(list_filter(e.e[2:len(e.e) - 1], lambda x: x <= l.value)) AS bin
    FROM long l JOIN edges e USING (feature, position) WHERE l.value IS NOT NULL AND len(e.e) >= 2
),
counts AS (
    SELECT feature, position, bin, count(*) FILTER (WHERE win = 'reference') AS rc,
           count(*) FILTER (WHERE win = 'current') AS cc
    FROM binned GROUP BY feature, position, bin
),
shares AS (
    SELECT g.feature, g.position, g.bin, g.e[g.bin + 1] AS lower, g.e[g.bin + 2] AS upper,
           coalesce(c.rc, 0) AS reference_count, coalesce(c.cc, 0) AS current_count,
           greatest(coalesce(c.rc, 0) / t.rn, 1e-6) AS reference_share,
           greatest(coalesce(c.cc, 0) / t.cn, 1e-6) AS current_share
    FROM grid g LEFT JOIN counts c USING (feature, position, bin), totals t
),
psi AS (
    SELECT n.feature, n.position,
           coalesce(sum((s.current_share - s.reference_share) * ln(s.current_share / s.reference_share)), 0.0) AS psi
    FROM names n LEFT JOIN shares s USING (feature, position) GROUP BY n.feature, n.position
),
status AS (
    SELECT *, CASE WHEN psi >= 0.25 THEN 'critical' WHEN psi >= 0.10 THEN 'warning' ELSE 'stable' END AS status FROM psi
)
SELECT feature, CAST(bin AS INTEGER) AS bin, lower, upper, reference_count, current_count, reference_share, current_share FROM shares
