WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
),
prec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT lower(user_principal) AS user_key, parent_resource, source_rank, position,
               license_assignment_state, create_time, last_login_time,
               license_assignment_state = 'ASSIGNED' AS has_license,
               row_number() OVER (PARTITION BY lower(user_principal)
                   ORDER BY CASE WHEN license_assignment_state = 'ASSIGNED' THEN 0 ELSE 1 END,
                            CASE WHEN license_assignment_state = 'ASSIGNED' THEN source_rank END ASC,
                            CASE WHEN license_assignment_state = 'ASSIGNED' THEN position END ASC,
                            source_rank DESC, position DESC) AS rn
        FROM seats
    ) x WHERE rn = 1
),
errs AS (
    SELECT string_agg(error, ' | ' ORDER BY source_rank) AS errors, count(*) AS error_count FROM source_errors
),
revoke_req AS (
    SELECT request_id, "user", parent_resource AS named FROM user_requests WHERE kind = 'revoke'
), store_prec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT lower(user_principal) AS user_key, parent_resource, source_rank, position,
               license_assignment_state, create_time, last_login_time,
               row_number() OVER (PARTITION BY lower(user_principal), parent_resource
                   ORDER BY CASE WHEN license_assignment_state = 'ASSIGNED' THEN 0 ELSE 1 END,
                            CASE WHEN license_assignment_state = 'ASSIGNED' THEN source_rank END ASC,
                            CASE WHEN license_assignment_state = 'ASSIGNED' THEN position END ASC,
                            source_rank DESC, position DESC) AS rn
        FROM seats
    ) x WHERE rn = 1
), status AS (
    SELECT r.request_id, r."user",
           coalesce(CASE WHEN r.named IS NULL THEN p.license_assignment_state ELSE sp.license_assignment_state END,
                    CASE WHEN r.named IS NULL AND (SELECT count(*) FROM source_errors) > 0 THEN 'ERROR'
                         WHEN r.named IS NOT NULL AND r.named IN (SELECT parent_resource FROM source_errors) THEN 'ERROR'
                         ELSE 'NOT_FOUND' END) AS state,
           CASE WHEN r.named IS NULL THEN p.position IS NOT NULL ELSE sp.position IS NOT NULL END AS found,
           CASE WHEN r.named IS NULL THEN p.parent_resource ELSE sp.parent_resource END AS parent_resource,
           CASE WHEN r.named IS NULL THEN p.last_login_time ELSE sp.last_login_time END AS last_login_time,
           CASE WHEN r.named IS NULL AND p.position IS NULL THEN (SELECT errors FROM errs)
                WHEN r.named IS NOT NULL AND sp.position IS NULL
                THEN (SELECT string_agg(error, ' | ' ORDER BY source_rank) FROM source_errors e WHERE e.parent_resource = r.named)
           END AS status_error
    FROM revoke_req r
    LEFT JOIN prec p ON r.named IS NULL AND p.user_key = lower(r."user")
    LEFT JOIN store_prec sp ON r.named IS NOT NULL AND sp.user_key = lower(r."user") AND sp.parent_resource = r.named
), fails AS (
    SELECT regexp_replace(lower("user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS fu, min(error) AS error FROM failures GROUP BY 1
), revoke AS (
    SELECT s.request_id, s."user", s.parent_resource,
           CASE WHEN NOT (s.found AND s.state = 'ASSIGNED') THEN 'SKIPPED'
                WHEN s.parent_resource IS NULL OR s.parent_resource = '' THEN 'FAILED'
                WHEN false THEN 'DRY_RUN'
                WHEN f.fu IS NOT NULL THEN 'FAILED'
                ELSE 'REVOKED' END AS outcome,
           CASE WHEN NOT (s.found AND s.state = 'ASSIGNED') THEN 'User does not have an active license (State: ' || coalesce(s.state, 'None') || ').'
                WHEN s.parent_resource IS NULL OR s.parent_resource = '' THEN 'License parent resource not found.'
                WHEN false THEN '[DRY RUN] Would unassign license from ' || s."user" || ' in ' || s.parent_resource || '.'
                WHEN f.fu IS NOT NULL THEN 'License revocation failed.'
                ELSE 'Successfully revoked Assist Enterprise license from ' || s."user" || '.' END AS message,
           CASE WHEN NOT (s.found AND s.state = 'ASSIGNED') THEN s.status_error
                WHEN s.parent_resource IS NULL OR s.parent_resource = '' THEN 'Parent resource is missing from status.'
                WHEN false THEN NULL
                WHEN f.fu IS NOT NULL THEN f.error END AS error,
           coalesce(strftime(s.last_login_time, '%m-%d-%Y'), 'N/A') AS last_activity
    FROM status s LEFT JOIN fails f ON f.fu = regexp_replace(lower(s."user"), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
events AS (
    SELECT 'license_revocation' AS event,
           CASE WHEN outcome = 'REVOKED' THEN 'INFO' WHEN error IS NOT NULL AND error <> '' THEN 'WARNING' ELSE 'NOTICE' END AS severity,
           TIMESTAMPTZ '2027-01-01 00:00:00+00' AS "timestamp", 'seat-governance' AS agent,
           'governance-2027-01-01' AS run_id, false AS dry_run, "user", parent_resource, last_activity,
           outcome = 'REVOKED' AS revoked, message, error
    FROM revoke
),
summary AS (
    SELECT 'run_summary' AS event, 'INFO' AS severity, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS "timestamp",
           'seat-governance' AS agent, 'governance-2027-01-01' AS run_id, false AS dry_run,
           CAST(45 AS INTEGER) AS inactivity_threshold_days,
           count(*) AS total_inactive_users,
           count(*) FILTER (WHERE outcome = 'REVOKED') AS total_revoked,
           count(*) FILTER (WHERE outcome = 'FAILED') AS total_failed,
           count(*) FILTER (WHERE outcome = 'SKIPPED') AS total_skipped
    FROM revoke
)
SELECT event, severity, "timestamp", agent, run_id, dry_run, "user", parent_resource, last_activity, revoked, message, error,
       CAST(NULL AS INTEGER) AS inactivity_threshold_days, CAST(NULL AS BIGINT) AS total_inactive_users,
       CAST(NULL AS BIGINT) AS total_revoked, CAST(NULL AS BIGINT) AS total_failed, CAST(NULL AS BIGINT) AS total_skipped, DATE '2027-01-01' AS event_date
FROM events
UNION ALL
SELECT event, severity, "timestamp", agent, run_id, dry_run, NULL, NULL, NULL, NULL, NULL, NULL,
       inactivity_threshold_days, total_inactive_users, total_revoked, total_failed, total_skipped, DATE '2027-01-01' AS event_date
FROM summary
