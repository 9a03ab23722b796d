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
    SELECT insert_id, ts AS prompt_ts, prompt FROM (
        SELECT insert_id, ts, CASE WHEN json_valid(json_payload)
                 AND json_type(json_extract(json_payload, '$.request.query.parts[0].text')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(json_payload, '$.request.query.parts[0].text') END AS prompt
        FROM flat
        WHERE log_name = 'projects/larkfield-assist-prod/logs/assistengine.apis.example%2Fuser_activity'
    ) p
    WHERE prompt IS NOT NULL
),
window_users AS (
    SELECT identity AS user_email, max(ts) AS last_ts FROM human_queries
    WHERE ts BETWEEN TIMESTAMPTZ '2026-12-30 21:00:00+00' AND TIMESTAMPTZ '2026-12-31 21:00:00+00'
    GROUP BY identity
),
window_prompts AS (
    SELECT * FROM prompts WHERE prompt_ts BETWEEN TIMESTAMPTZ '2026-12-30 21:00:00+00' AND TIMESTAMPTZ '2026-12-31 21:00:00+00'
),
band AS (
    SELECT u.user_email, u.last_ts, p.prompt_ts, p.prompt,
           CASE WHEN p.prompt_ts IS NOT NULL THEN abs(epoch_us(u.last_ts) - epoch_us(p.prompt_ts)) // 1000 END AS distance_ms
    FROM window_users u
    LEFT JOIN window_prompts p
      ON abs(epoch_us(u.last_ts) - epoch_us(p.prompt_ts)) // 1000 < 30000
),
nearest AS (
    SELECT user_email, last_ts, prompt_ts, prompt, distance_ms FROM (
        SELECT *, row_number() OVER (PARTITION BY user_email
                                     ORDER BY distance_ms ASC NULLS LAST, prompt_ts ASC, prompt ASC) AS rn
        FROM band
    ) b WHERE rn = 1
)
SELECT user_email, last_ts, prompt_ts, prompt, distance_ms FROM nearest
