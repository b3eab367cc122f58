-- One decoded event per transaction id: its first delivery by broker time, partition and offset.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' '
           || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
           || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
           || chr(8239) || chr(8287) || chr(12288) AS chars
),
msg AS (
    SELECT topic, "partition", "offset", broker_time, try(decode(value)) AS txt FROM event_messages WHERE value IS NOT NULL
),
obj AS (
    SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS is_object FROM msg
),
f AS (
    SELECT topic, "partition", "offset", broker_time, NOT is_object AS malformed,
           CASE WHEN is_object THEN try(json_extract_string(txt, ['$.transaction_id', '$.customer_id', '$.event_time',
               '$.amount', '$.currency', '$.merchant_category', '$.country', '$.device_trust_score',
               '$.account_age_days', '$.is_new_device', '$.velocity_1h', '$.distance_km', '$.chargeback_history',
               '$.is_fraud'])) END AS v
    FROM obj
),
stripped AS (
    SELECT topic, "partition", "offset", broker_time, malformed,
           trim(v[1], ws.chars) AS t_id, trim(v[2], ws.chars) AS t_cust, upper(trim(v[3], ws.chars)) AS t_time,
           trim(v[4], ws.chars) AS t_amount, upper(trim(v[5], ws.chars)) AS t_currency,
           lower(trim(v[6], ws.chars)) AS t_merchant, upper(trim(v[7], ws.chars)) AS t_country,
           trim(v[8], ws.chars) AS t_trust, trim(v[9], ws.chars) AS t_age, lower(trim(v[10], ws.chars)) AS t_flag,
           trim(v[11], ws.chars) AS t_velocity, trim(v[12], ws.chars) AS t_distance,
           trim(v[13], ws.chars) AS t_chargeback, trim(v[14], ws.chars) AS t_label
    FROM f, ws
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
             WHEN regexp_full_match(t_label, '[+-]?\d+') THEN TRY_CAST(t_label AS INTEGER) END AS v_label
    FROM time_parts
),
decoded AS (
SELECT topic, "partition", "offset", broker_time, t_id AS transaction_id, t_cust AS customer_id, v_time AS event_time,
       v_amount AS amount, t_currency AS currency, t_merchant AS merchant_category, t_country AS country,
       v_trust AS device_trust_score, v_age AS account_age_days, v_flag AS is_new_device, v_velocity AS velocity_1h,
       v_distance AS distance_km, v_chargeback AS chargeback_history, v_label AS is_fraud, malformed,
       CASE WHEN t_label IS NOT NULL AND t_label NOT IN ('', 'null') AND v_label IS NULL THEN 'is_fraud'
            WHEN t_time IS NOT NULL AND v_time IS NULL THEN 'event_time'
            WHEN t_amount IS NOT NULL AND v_amount IS NULL THEN 'amount'
            WHEN t_trust IS NOT NULL AND v_trust IS NULL THEN 'device_trust_score'
            WHEN t_age IS NOT NULL AND v_age IS NULL THEN 'account_age_days'
            WHEN t_flag IS NOT NULL AND v_flag IS NULL THEN 'is_new_device'
            WHEN t_velocity IS NOT NULL AND v_velocity IS NULL THEN 'velocity_1h'
            WHEN t_distance IS NOT NULL AND v_distance IS NULL THEN 'distance_km'
            WHEN t_chargeback IS NOT NULL AND v_chargeback IS NULL THEN 'chargeback_history' END AS parse_error
FROM parsed
)
SELECT transaction_id, customer_id, event_time, amount, currency, merchant_category, country, device_trust_score, account_age_days, is_new_device, velocity_1h, distance_km, chargeback_history, is_fraud, "offset"
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY broker_time, "partition", "offset") AS rn
    FROM decoded WHERE NOT malformed AND transaction_id IS NOT NULL)
WHERE rn = 1
