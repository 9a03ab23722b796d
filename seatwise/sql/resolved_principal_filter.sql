WITH flat AS (
    SELECT insert_id, "timestamp" AS ts,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs WHERE proto_payload IS NOT NULL
)
SELECT insert_id, "timestamp", identity FROM (
    SELECT insert_id, ts AS "timestamp", regexp_replace(lower(coalesce(email, nullif(regexp_extract(subject, '/subject/(.+)$', 1), ''))), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS identity FROM flat
) r WHERE identity IS NOT NULL AND identity <> ''
