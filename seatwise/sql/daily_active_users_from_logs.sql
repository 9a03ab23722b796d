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
)
SELECT CAST(ts AS DATE) AS "date", count(DISTINCT identity) AS active_users, count(DISTINCT insert_id) AS query_calls
FROM human_queries WHERE ts IS NOT NULL GROUP BY 1
