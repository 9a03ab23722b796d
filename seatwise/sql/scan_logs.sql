WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
)
SELECT insert_id, ts AS "timestamp", receive_timestamp, log_name, severity, json_payload,
       service_name, method_name, email AS principal_email, subject AS principal_subject
FROM flat
