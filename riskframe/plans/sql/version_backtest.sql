-- Every registered version scored on the labelled stored events, with its latest promotion threshold
-- (0.5 if never promoted), rank-sum AUC (ties by transaction id), recall, precision and the gate.
WITH m AS (SELECT DISTINCT ON (model_name, model_version) * FROM risk_models),
t AS (SELECT model_version, arg_max(threshold, promoted_at) AS threshold FROM model_promotions GROUP BY model_version),
ev AS (
    SELECT transaction_id, label, [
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
        (currency = 'GBP')::INTEGER::DOUBLE, (currency = 'USD')::INTEGER::DOUBLE] AS x
    FROM (SELECT *, (floor(epoch_us(event_time) / 3600000000)::BIGINT % 24) AS h FROM (
        SELECT DISTINCT * FROM transaction_events
        WHERE transaction_id IS NOT NULL AND customer_token IS NOT NULL AND event_time IS NOT NULL
          AND amount IS NOT NULL AND currency IS NOT NULL AND merchant_category IS NOT NULL AND country IS NOT NULL
          AND device_trust_score IS NOT NULL AND account_age_days IS NOT NULL AND is_new_device IS NOT NULL
          AND velocity_1h IS NOT NULL AND distance_km IS NOT NULL AND chargeback_history IS NOT NULL
          AND created_at IS NOT NULL AND amount > 0 AND device_trust_score >= 0 AND device_trust_score <= 1
          AND NOT isnan(device_trust_score) AND account_age_days >= 0 AND velocity_1h >= 0 AND distance_km >= 0
          AND NOT isnan(distance_km) AND chargeback_history >= 0 AND label IN (0, 1)))
),
scored AS (
    SELECT m.model_version, coalesce(t.threshold, 0.5) AS threshold, ev.transaction_id, ev.label,
           1.0 / (1.0 + exp(-greatest(least(
               list_sum(list_transform(range(1, 27), lambda j: m.weights[j] * (ev.x[j] - m.mean[j]) / m.scale[j])) + m.bias,
               30.0), -30.0))) AS score
    FROM ev, m LEFT JOIN t USING (model_version)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY score, transaction_id) AS r FROM scored
),
agg AS (
    SELECT model_version, threshold, count(*) AS "rows",
           count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
           sum(r) FILTER (WHERE label = 1) AS rank_sum,
           count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
           count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
           count(*) FILTER (WHERE score < threshold AND label = 1) AS fn
    FROM ranked GROUP BY model_version, threshold
),
metrics AS (
    SELECT model_version, threshold, "rows",
           CASE WHEN p = 0 OR n = 0 THEN 0.5 ELSE (rank_sum - p * (p + 1) / 2.0) / (p::DOUBLE * n) END AS roc_auc,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision
    FROM agg
)
SELECT *, roc_auc >= 0.65 AND recall >= 0.25 AS passes_gate FROM metrics
