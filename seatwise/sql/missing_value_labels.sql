WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
)
SELECT l.source_rank, l.position,
       coalesce(strftime(l.create_time, '%m-%d-%Y'), 'N/A') AS assigned_label,
       coalesce(strftime(l.create_time, '%m-%d-%Y'), '—') AS assigned_display,
       coalesce(strftime(l.last_login_time, '%m-%d-%Y'), 'N/A') AS last_used_label,
       coalesce(strftime(l.last_login_time, '%m-%d-%Y'), '—') AS last_used_display,
       coalesce(strftime(a.last_date, '%Y-%m-%d'), 'never') AS activity_label
FROM licenses l
LEFT JOIN (
    SELECT email, max(CAST(ts AS DATE)) AS last_date FROM flat
    WHERE service_name = 'assistengine.apis.example' AND ts IS NOT NULL GROUP BY email
) a ON a.email = l.user_principal
