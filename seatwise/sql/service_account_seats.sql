WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
)
SELECT parent_resource, user_principal AS "user", max(last_login_time) AS last_login_time,
       max(last_login_time) IS NULL OR max(last_login_time) < TIMESTAMPTZ '2026-11-17 00:00:00+00' AS dormant
FROM seats
WHERE license_assignment_state = 'ASSIGNED' AND ends_with(regexp_replace(lower(user_principal), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.svcaccount.example')
GROUP BY parent_resource, user_principal
