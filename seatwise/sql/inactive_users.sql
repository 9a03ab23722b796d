WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
)
SELECT "user", coalesce(strftime(last_date, '%Y-%m-%d'), 'never') AS last_activity FROM (
    SELECT email AS "user", max(CAST(ts AS DATE)) AS last_date
    FROM flat WHERE service_name = 'assistengine.apis.example'
    GROUP BY email
) g
WHERE (last_date IS NULL OR last_date < DATE '2026-11-17')
  AND "user" IS NOT NULL AND "user" <> '' AND NOT ends_with("user", '.svcaccount.example')
