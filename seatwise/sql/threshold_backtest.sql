WITH days AS (
    SELECT DISTINCT proto_payload.audit_log.authentication_info.principal_email AS email, CAST("timestamp" AS DATE) AS day
    FROM logs WHERE proto_payload.audit_log.service_name = 'assistengine.apis.example' AND "timestamp" IS NOT NULL
),
spells AS (
    SELECT a.email, min(b.day) AS back, coalesce(min(b.day), DATE '2027-01-01') - a.day AS length
    FROM days a LEFT JOIN days b ON a.email = b.email AND b.day > a.day
    WHERE a.email <> '' AND NOT ends_with(a.email, '.svcaccount.example')
    GROUP BY a.email, a.day
)
SELECT t AS threshold_days, count(DISTINCT email) AS flagged_users, count(email) AS flagged_spells, count(back) AS returned_spells
FROM (VALUES (15), (30), (45), (60), (90)) AS thresholds(t) LEFT JOIN spells ON length > t
GROUP BY t
