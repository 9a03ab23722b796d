WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
)
SELECT r.request_id, r."user",
       coalesce(strftime(a.last_date, '%Y-%m-%d'), 'never') AS last_activity,
       a.last_method,
       CAST(DATE '2027-01-01' - a.last_date AS INTEGER) AS days_since_activity
FROM user_requests r
LEFT JOIN (
    SELECT email, max(CAST(ts AS DATE)) AS last_date,
           arg_max(method_name, (ts IS NOT NULL, coalesce(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), method_name IS NOT NULL, coalesce(method_name, ''))) AS last_method
    FROM flat WHERE service_name = 'assistengine.apis.example' AND email IS NOT NULL
    GROUP BY email
) a ON a.email = r."user"
WHERE r.kind = 'last_activity'
