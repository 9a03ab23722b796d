WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
)
SELECT email AS "user", CAST(DATE '2027-01-01' - max(CAST(ts AS DATE)) AS INTEGER) AS days_since_activity
FROM flat WHERE service_name = 'assistengine.apis.example' GROUP BY email
