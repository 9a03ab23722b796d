WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
),
nights AS (SELECT CAST(d AS DATE) AS night FROM generate_series(DATE '2026-09-01', DATE '2026-12-31', INTERVAL 1 DAY) s(d)),
arrived AS (
    SELECT email, greatest(CAST(receive_timestamp AS DATE), DATE '2026-09-01') AS night, max(CAST(ts AS DATE)) AS last_date
    FROM flat
    WHERE service_name = 'assistengine.apis.example' AND email <> '' AND NOT ends_with(email, '.svcaccount.example')
    GROUP BY 1, 2
),
-- Every user on every night from the first delivery on, with what was known by then.
known AS (
    SELECT n.night, a.email, max(a.last_date) AS last_date
    FROM nights n JOIN arrived a ON a.night <= n.night GROUP BY 1, 2
),
status AS (
    SELECT night, email, last_date, last_date IS NULL OR last_date < night + 1 - 45 AS inactive FROM known
),
changed AS (
    SELECT *, lag(inactive, 1, false) OVER (PARTITION BY email ORDER BY night) AS before FROM status
)
SELECT night, email AS "user", CASE WHEN inactive THEN 'inactive' ELSE 'active' END AS change,
       coalesce(strftime(last_date, '%Y-%m-%d'), 'never') AS last_activity
FROM changed WHERE inactive <> before
