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
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
),
assigned AS (SELECT * FROM seats WHERE license_assignment_state = 'ASSIGNED'),
errs AS (SELECT string_agg(error, ' | ' ORDER BY source_rank) AS errors FROM source_errors),
unlisted AS (SELECT CASE WHEN (SELECT count(*) FROM assigned) = 0 THEN errors END AS error FROM errs),
inactive AS (
    SELECT email FROM flat
    WHERE service_name = 'assistengine.apis.example' AND email <> '' AND NOT ends_with(email, '.svcaccount.example')
    GROUP BY email HAVING max(ts) IS NULL OR CAST(max(ts) AS DATE) < DATE '2026-11-17'
)
SELECT 'inactive_users' AS query, TIMESTAMPTZ '2026-11-17 00:00:00+00' AS threshold,
       CAST(NULL AS TIMESTAMPTZ) AS window_start, CAST(NULL AS TIMESTAMPTZ) AS window_end,
       (SELECT count(*) FROM inactive) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'dormant_seats', CASE WHEN (SELECT error FROM unlisted) IS NULL THEN TIMESTAMPTZ '2026-11-17 00:00:00+00' END,
       NULL, NULL,
       (SELECT count(*) FROM assigned WHERE last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00'),
       (SELECT error FROM unlisted)
UNION ALL
SELECT 'licensed_users', NULL, NULL, NULL, (SELECT count(*) FROM assigned), (SELECT error FROM unlisted)
UNION ALL
SELECT 'scan_licenses', NULL, NULL, NULL, (SELECT count(*) FROM seats), (SELECT errors FROM errs)
UNION ALL
SELECT 'usage_audit', NULL, TIMESTAMPTZ '2026-12-30 21:00:00+00', TIMESTAMPTZ '2026-12-31 21:00:00+00',
       (SELECT count(DISTINCT identity) FROM human_queries
        WHERE ts BETWEEN TIMESTAMPTZ '2026-12-30 21:00:00+00' AND TIMESTAMPTZ '2026-12-31 21:00:00+00'), NULL
