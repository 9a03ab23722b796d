WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
)
SELECT "user", last_method FROM (
    SELECT email AS "user", method_name AS last_method,
           row_number() OVER (PARTITION BY email ORDER BY ts DESC NULLS LAST, method_name DESC NULLS LAST) AS rn
    FROM flat WHERE service_name = 'assistengine.apis.example'
) m WHERE rn = 1
