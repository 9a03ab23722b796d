WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
),
dormant AS (
    SELECT user_principal AS "user", parent_resource, last_login_time FROM seats
    WHERE license_assignment_state = 'ASSIGNED'
      AND (last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00')
      AND NOT ends_with(regexp_replace(lower(user_principal), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '.svcaccount.example')
), candidates AS (
    SELECT "user", parent_resource, max(last_login_time) AS last_login_time FROM dormant GROUP BY 1, 2
), cycle_fails AS (
    SELECT regexp_replace(lower("user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS fu, min(error) AS error FROM failures GROUP BY 1
), cycle AS (
    SELECT c."user", c.parent_resource,
           coalesce(CASE WHEN epoch_us(c.last_login_time) % 1000000 = 0
                         THEN strftime(c.last_login_time, '%Y-%m-%dT%H:%M:%S+00:00')
                         ELSE strftime(c.last_login_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') END, 'never') AS last_activity,
           CASE WHEN false THEN 'DRY_RUN' WHEN f.fu IS NOT NULL THEN 'FAILED' ELSE 'REVOKED' END AS outcome,
           NOT false AND f.fu IS NULL AS revoked,
           CASE WHEN false THEN '[DRY RUN] Would unassign license from ' || c."user" || ' in ' || c.parent_resource || '.'
                WHEN f.fu IS NOT NULL THEN 'License revocation failed.'
                ELSE 'Successfully revoked Assist Enterprise license from ' || c."user" || '.' END AS message,
           CASE WHEN NOT false AND f.fu IS NOT NULL THEN f.error END AS error
    FROM candidates c LEFT JOIN cycle_fails f ON f.fu = regexp_replace(lower(c."user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
)
SELECT count(*) AS found,
       count(*) FILTER (WHERE outcome = 'REVOKED') AS revoked,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE outcome = 'DRY_RUN') AS dry_run,
       coalesce(list_sort(list(DISTINCT error) FILTER (WHERE error IS NOT NULL)), []) AS errors
FROM cycle
