-- Per landed row: position, transaction id, validity and the contract error.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' '
           || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
           || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
           || chr(8239) || chr(8287) || chr(12288) AS chars
),
stripped AS (
    SELECT r.*,
           trim(coalesce(r.transaction_id, ''), ws.chars) AS t_id, trim(coalesce(r.customer_id, ''), ws.chars) AS t_cust,
           upper(trim(coalesce(r.event_time, ''), ws.chars)) AS t_time, trim(coalesce(r.amount, ''), ws.chars) AS t_amount,
           upper(trim(coalesce(r.currency, ''), ws.chars)) AS t_currency,
           lower(trim(coalesce(r.merchant_category, ''), ws.chars)) AS t_merchant,
           upper(trim(coalesce(r.country, ''), ws.chars)) AS t_country,
           trim(coalesce(r.device_trust_score, ''), ws.chars) AS t_trust,
           trim(coalesce(r.account_age_days, ''), ws.chars) AS t_age,
           lower(trim(coalesce(r.is_new_device, ''), ws.chars)) AS t_flag,
           trim(coalesce(r.velocity_1h, ''), ws.chars) AS t_velocity,
           trim(coalesce(r.distance_km, ''), ws.chars) AS t_distance,
           trim(coalesce(r.chargeback_history, ''), ws.chars) AS t_chargeback,
           trim(coalesce(r.is_fraud, ''), ws.chars) AS t_label
    FROM raw_transactions r, ws
),
time_parts AS (
    SELECT *, regexp_extract(t_time,
        '^(\d{4})-?(\d{2})-?(\d{2})[T ](\d{2}):?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?(Z|[+-]\d{2}(?::?\d{2})?)?$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS tp
    FROM stripped
),
parsed AS (
    SELECT *,
        CASE WHEN tp.y <> '' THEN try_strptime(
            tp.y || '-' || tp.mo || '-' || tp.d || ' ' || tp.h || ':' || tp.mi || ':'
            || CASE WHEN tp.s = '' THEN '00' ELSE tp.s END || '.' || left(rpad(tp.f, 6, '0'), 6)
            || CASE WHEN tp.z IN ('', 'Z') THEN '+00:00'
                    WHEN length(tp.z) = 3 THEN tp.z || ':00'
                    WHEN length(tp.z) = 5 THEN left(tp.z, 3) || ':' || right(tp.z, 2)
                    ELSE tp.z END,
            '%Y-%m-%d %H:%M:%S.%f%z') END AS v_time,
        CASE WHEN regexp_full_match(t_amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t_amount AS DOUBLE)
             WHEN regexp_full_match(lower(t_amount), '[+-]?nan') THEN 'NaN'::DOUBLE
             WHEN regexp_full_match(lower(t_amount), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
             WHEN regexp_full_match(lower(t_amount), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS v_amount,
        CASE WHEN regexp_full_match(t_trust, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t_trust AS DOUBLE)
             WHEN regexp_full_match(lower(t_trust), '[+-]?nan') THEN 'NaN'::DOUBLE
             WHEN regexp_full_match(lower(t_trust), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
             WHEN regexp_full_match(lower(t_trust), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS v_trust,
        CASE WHEN regexp_full_match(t_distance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t_distance AS DOUBLE)
             WHEN regexp_full_match(lower(t_distance), '[+-]?nan') THEN 'NaN'::DOUBLE
             WHEN regexp_full_match(lower(t_distance), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
             WHEN regexp_full_match(lower(t_distance), '-inf(inity)?') THEN '-Infinity'::DOUBLE END AS v_distance,
        CASE WHEN regexp_full_match(t_age, '[+-]?\d+') THEN TRY_CAST(t_age AS INTEGER) END AS v_age,
        CASE WHEN regexp_full_match(t_velocity, '[+-]?\d+') THEN TRY_CAST(t_velocity AS INTEGER) END AS v_velocity,
        CASE WHEN regexp_full_match(t_chargeback, '[+-]?\d+') THEN TRY_CAST(t_chargeback AS INTEGER) END AS v_chargeback,
        CASE WHEN t_flag IN ('1', 'true', 't', 'yes') THEN true WHEN t_flag IN ('0', 'false', 'f', 'no') THEN false END AS v_flag,
        CASE WHEN t_label IN ('', 'null') THEN NULL
             WHEN regexp_full_match(t_label, '[+-]?\d+') THEN TRY_CAST(t_label AS INTEGER) END AS v_label,
        (t_label NOT IN ('', 'null') AND (NOT regexp_full_match(t_label, '[+-]?\d+') OR TRY_CAST(t_label AS INTEGER) IS NULL)) AS bad_label
    FROM time_parts
),
first_failure AS (
    SELECT *,
        CASE WHEN bad_label THEN 'is_fraud'
             WHEN v_time IS NULL THEN 'event_time'
             WHEN v_amount IS NULL THEN 'amount'
             WHEN v_trust IS NULL THEN 'device_trust_score'
             WHEN v_age IS NULL THEN 'account_age_days'
             WHEN v_flag IS NULL THEN 'is_new_device'
             WHEN v_velocity IS NULL THEN 'velocity_1h'
             WHEN v_distance IS NULL THEN 'distance_km'
             WHEN v_chargeback IS NULL THEN 'chargeback_history' END AS parse_error
    FROM parsed
),
judged AS (
    SELECT *,
        CASE WHEN parse_error IS NOT NULL THEN
                 printf('invalid %s: ''%s''', parse_error, coalesce(CASE parse_error
                     WHEN 'is_fraud' THEN is_fraud WHEN 'event_time' THEN event_time WHEN 'amount' THEN amount
                     WHEN 'device_trust_score' THEN device_trust_score WHEN 'account_age_days' THEN account_age_days
                     WHEN 'is_new_device' THEN is_new_device WHEN 'velocity_1h' THEN velocity_1h
                     WHEN 'distance_km' THEN distance_km WHEN 'chargeback_history' THEN chargeback_history END, ''))
             ELSE nullif(concat_ws('; ',
                 CASE WHEN t_id = '' THEN 'transaction_id must not be empty' END,
                 CASE WHEN t_cust = '' THEN 'customer_id must not be empty' END,
                 CASE WHEN NOT (isfinite(v_amount) AND v_amount > 0 AND v_amount <= 1000000) THEN 'amount must be in (0, 1_000_000]' END,
                 CASE WHEN t_currency NOT IN ('PLN', 'EUR', 'GBP', 'USD') THEN 'unsupported currency: ' || t_currency END,
                 CASE WHEN t_merchant NOT IN ('grocery', 'electronics', 'travel', 'gaming', 'fashion', 'utilities')
                      THEN 'unsupported merchant_category: ' || t_merchant END,
                 CASE WHEN t_country NOT IN ('PL', 'DE', 'FR', 'GB', 'US', 'ES', 'IT') THEN 'unsupported country: ' || t_country END,
                 CASE WHEN NOT (isfinite(v_trust) AND v_trust >= 0 AND v_trust <= 1) THEN 'device_trust_score must be between 0 and 1' END,
                 CASE WHEN v_age < 0 THEN 'account_age_days must be non-negative' END,
                 CASE WHEN v_velocity < 0 THEN 'velocity_1h must be non-negative' END,
                 CASE WHEN NOT (isfinite(v_distance) AND v_distance >= 0) THEN 'distance_km must be non-negative' END,
                 CASE WHEN v_chargeback < 0 THEN 'chargeback_history must be non-negative' END,
                 CASE WHEN v_label IS NOT NULL AND v_label NOT IN (0, 1) THEN 'is_fraud must be 0, 1, or null' END
             ), '') END AS error
    FROM first_failure
)
SELECT source_file, line_no, t_id AS transaction_id, error IS NULL AS valid, error FROM judged
