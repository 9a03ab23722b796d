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
seats AS (
    SELECT DISTINCT regexp_replace(lower(user_principal), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS user_email, snapshot_date AS day
    FROM seat_snapshots WHERE license_assignment_state = 'ASSIGNED'
),
use AS (
    SELECT DISTINCT identity AS user_email, CAST(ts AS DATE) AS day FROM human_queries
    WHERE CAST(ts AS DATE) IN (SELECT snapshot_date FROM seat_snapshots)
),
days AS (
    SELECT coalesce(s.user_email, u.user_email) AS user_email, coalesce(s.day, u.day) AS day,
           s.day IS NOT NULL AS seat, u.day IS NOT NULL AS active
    FROM (SELECT * FROM seats WHERE user_email <> '' AND NOT ends_with(user_email, '.svcaccount.example')) s
    FULL JOIN use u ON s.user_email = u.user_email AND s.day = u.day
)
SELECT user_email, CAST(date_trunc('month', day) AS DATE) AS month, count(*) FILTER (WHERE seat) AS seat_days,
       count(*) FILTER (WHERE active) AS active_days, count(*) FILTER (WHERE seat AND active) AS covered_days
FROM days GROUP BY 1, 2
