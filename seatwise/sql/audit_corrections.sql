WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
),
human_queries AS (
    SELECT insert_id, ts, receive_timestamp, identity FROM (
        SELECT insert_id, ts, receive_timestamp, regexp_replace(lower(coalesce(email, nullif(regexp_extract(subject, '/subject/(.+)$', 1), ''))), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS identity
        FROM flat
        WHERE service_name = 'assistengine.apis.example'
          AND (contains(method_name, 'StreamAssist') OR contains(method_name, 'SearchService.Search')
           OR contains(method_name, 'ConversationalSearchService.AnswerQuery')
           OR contains(method_name, 'ConversationalSearchService.ConverseConversation'))
    ) q
    WHERE identity IS NOT NULL AND identity <> '' AND NOT ends_with(identity, '.svcaccount.example')
),
prompts AS (
    SELECT insert_id, ts AS prompt_ts, receive_timestamp, prompt FROM (
        SELECT insert_id, ts, receive_timestamp, CASE WHEN json_valid(json_payload)
                 AND json_type(json_extract(json_payload, '$.request.query.parts[0].text')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(json_payload, '$.request.query.parts[0].text') END AS prompt
        FROM flat
        WHERE log_name = 'projects/larkfield-assist-prod/logs/assistengine.apis.example%2Fuser_activity'
    ) p
    WHERE prompt IS NOT NULL
),
seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
),
license_type_of AS (
    SELECT c.license_config,
           CASE WHEN c.license_config IS NULL OR c.license_config = '' THEN 'Assist Enterprise'
                WHEN t.display_name IS NOT NULL THEN t.display_name
                WHEN c.rid = '' THEN 'Assist Enterprise'
                WHEN s.display_name IS NOT NULL THEN s.display_name
                ELSE array_to_string(list_transform(regexp_extract_all(replace(replace(c.rid, '-', ' '), '_', ' '), '(\pL+|\PL+)'), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')
           END AS license_type
    FROM (SELECT DISTINCT license_config, regexp_extract(coalesce(license_config, ''), '[^/]*$') AS rid FROM licenses) c
    LEFT JOIN license_configs lc ON lc.name = c.license_config
    LEFT JOIN tier_names t ON t.tier = lc.subscription_tier
    LEFT JOIN sku_names s ON s.sku = regexp_replace(lower(c.rid), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
details AS (
    SELECT d.user_key,
           coalesce(strftime(d.create_time, '%m-%d-%Y'), 'N/A') AS assigned_date,
           lt.license_type
    FROM (
        SELECT lower(user_principal) AS user_key, create_time, license_config,
               row_number() OVER (PARTITION BY lower(user_principal) ORDER BY source_rank DESC, position DESC) AS rn
        FROM seats
    ) d
    JOIN license_type_of lt ON lt.license_config IS NOT DISTINCT FROM d.license_config
    WHERE d.rn = 1
),
bf_users AS (
    SELECT (date_trunc('day', ts - INTERVAL 21 HOUR) + INTERVAL 21 HOUR) AS window_start, identity AS user_email, max(ts) AS last_ts
    FROM human_queries WHERE ts >= TIMESTAMPTZ '2026-08-31 21:00:00+00' AND ts < TIMESTAMPTZ '2026-12-31 21:00:00+00' GROUP BY 1, 2
), bf_prompts AS (
    SELECT (date_trunc('day', prompt_ts - INTERVAL 21 HOUR) + INTERVAL 21 HOUR) AS window_start, prompt_ts, prompt
    FROM prompts WHERE prompt_ts >= TIMESTAMPTZ '2026-08-31 21:00:00+00' AND prompt_ts < TIMESTAMPTZ '2026-12-31 21:00:00+00'
), bf_band AS (
    SELECT u.window_start, u.user_email, u.last_ts, p.prompt_ts, p.prompt,
           CASE WHEN p.prompt_ts IS NOT NULL THEN abs(epoch_us(u.last_ts) - epoch_us(p.prompt_ts)) // 1000 END AS distance_ms
    FROM bf_users u LEFT JOIN bf_prompts p
      ON p.window_start = u.window_start AND abs(epoch_us(u.last_ts) - epoch_us(p.prompt_ts)) // 1000 < 30000
), bf_nearest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start, user_email
                                     ORDER BY distance_ms ASC NULLS LAST, prompt_ts ASC, prompt ASC) AS rn
        FROM bf_band
    ) b WHERE rn = 1
), backfill AS (
    SELECT n.window_start, n.window_start + INTERVAL 1 DAY AS window_end, n.user_email,
           coalesce(d.assigned_date, 'N/A') AS license_assigned_date,
           coalesce(d.license_type, 'Assist Enterprise') AS license_type,
           strftime(n.last_ts, '%m-%d-%Y') AS last_used_date, coalesce(n.prompt, '') AS prompt
    FROM bf_nearest n LEFT JOIN details d ON d.user_key = n.user_email
), old_bf_users AS (
    SELECT (date_trunc('day', ts - INTERVAL 21 HOUR) + INTERVAL 21 HOUR) AS window_start, identity AS user_email, max(ts) AS last_ts
    FROM human_queries WHERE ts >= TIMESTAMPTZ '2026-08-31 21:00:00+00' AND ts < TIMESTAMPTZ '2026-12-31 21:00:00+00' AND receive_timestamp <= date_trunc('day', ts - INTERVAL 21 HOUR) + INTERVAL 45 HOUR GROUP BY 1, 2
), old_bf_prompts AS (
    SELECT (date_trunc('day', prompt_ts - INTERVAL 21 HOUR) + INTERVAL 21 HOUR) AS window_start, prompt_ts, prompt
    FROM prompts WHERE receive_timestamp <= date_trunc('day', prompt_ts - INTERVAL 21 HOUR) + INTERVAL 45 HOUR AND prompt_ts >= TIMESTAMPTZ '2026-08-31 21:00:00+00' AND prompt_ts < TIMESTAMPTZ '2026-12-31 21:00:00+00'
), old_bf_band AS (
    SELECT u.window_start, u.user_email, u.last_ts, p.prompt_ts, p.prompt,
           CASE WHEN p.prompt_ts IS NOT NULL THEN abs(epoch_us(u.last_ts) - epoch_us(p.prompt_ts)) // 1000 END AS distance_ms
    FROM old_bf_users u LEFT JOIN old_bf_prompts p
      ON p.window_start = u.window_start AND abs(epoch_us(u.last_ts) - epoch_us(p.prompt_ts)) // 1000 < 30000
), old_bf_nearest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start, user_email
                                     ORDER BY distance_ms ASC NULLS LAST, prompt_ts ASC, prompt ASC) AS rn
        FROM old_bf_band
    ) b WHERE rn = 1
), old_backfill AS (
    SELECT n.window_start, n.window_start + INTERVAL 1 DAY AS window_end, n.user_email,
           coalesce(d.assigned_date, 'N/A') AS license_assigned_date,
           coalesce(d.license_type, 'Assist Enterprise') AS license_type,
           strftime(n.last_ts, '%m-%d-%Y') AS last_used_date, coalesce(n.prompt, '') AS prompt
    FROM old_bf_nearest n LEFT JOIN details d ON d.user_key = n.user_email
)
SELECT n.window_start, n.window_end, n.user_email, CASE WHEN o.user_email IS NULL THEN 'added' ELSE 'changed' END AS change,
       n.license_assigned_date, n.license_type, n.last_used_date, n.prompt
FROM backfill n LEFT JOIN old_backfill o ON o.window_start = n.window_start AND o.user_email = n.user_email
WHERE o.user_email IS NULL OR (o.license_assigned_date, o.license_type, o.last_used_date, o.prompt)
      <> (n.license_assigned_date, n.license_type, n.last_used_date, n.prompt)
