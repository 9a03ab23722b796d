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
), entries AS (
    SELECT e.insert_id, e.ts, e.received, h.identity AS query_user FROM (
        SELECT insert_id, min(ts) AS ts, min(receive_timestamp) AS received FROM flat WHERE ts IS NOT NULL GROUP BY insert_id
    ) e LEFT JOIN (SELECT insert_id, max(identity) AS identity FROM human_queries GROUP BY insert_id) h ON h.insert_id = e.insert_id
)
SELECT window_start, count(*) AS entries,
       count(*) FILTER (WHERE received > window_start + INTERVAL 1 DAY) AS late_entries,
       count(DISTINCT query_user) FILTER (WHERE received > window_start + INTERVAL 1 DAY) AS late_query_users
FROM (SELECT *, (date_trunc('day', ts - INTERVAL 21 HOUR) + INTERVAL 21 HOUR) AS window_start FROM entries WHERE ts >= TIMESTAMPTZ '2026-08-31 21:00:00+00' AND ts < TIMESTAMPTZ '2026-12-31 21:00:00+00') w
GROUP BY window_start
