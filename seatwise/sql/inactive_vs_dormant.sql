WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
),
seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
), inactive AS (
    SELECT "user", coalesce(strftime(last_date, '%Y-%m-%d'), 'never') AS last_activity FROM (
        SELECT email AS "user", max(CAST(ts AS DATE)) AS last_date
        FROM flat WHERE service_name = 'assistengine.apis.example' GROUP BY email
    ) g
    WHERE (last_date IS NULL OR last_date < DATE '2026-11-17')
      AND "user" IS NOT NULL AND "user" <> '' AND NOT ends_with("user", '.svcaccount.example')
), dormant AS (
    SELECT user_principal AS "user", parent_resource FROM seats
    WHERE license_assignment_state = 'ASSIGNED'
      AND (last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00')
      AND NOT ends_with(regexp_replace(lower(user_principal), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.svcaccount.example')
), keys AS (
    SELECT regexp_replace(lower("user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS user_key FROM inactive
    UNION SELECT regexp_replace(lower("user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') FROM dormant
)
SELECT k.user_key,
       EXISTS (SELECT 1 FROM inactive i WHERE regexp_replace(lower(i."user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = k.user_key) AS log_inactive,
       EXISTS (SELECT 1 FROM dormant d WHERE regexp_replace(lower(d."user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = k.user_key) AS seat_dormant,
       (SELECT CASE WHEN bool_or(i.last_activity = 'never') THEN 'never' ELSE min(i.last_activity) END
        FROM inactive i WHERE regexp_replace(lower(i."user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = k.user_key) AS log_last_activity,
       (SELECT count(DISTINCT (d.parent_resource, d."user")) FROM dormant d WHERE regexp_replace(lower(d."user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = k.user_key) AS dormant_seats
FROM keys k
