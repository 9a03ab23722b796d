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
)
SELECT r.request_id, r."user",
       CASE WHEN p.position IS NOT NULL THEN p.license_assignment_state
            WHEN (SELECT error_count FROM errs) > 0 THEN 'ERROR' ELSE 'NOT_FOUND' END AS state,
       p.parent_resource, p.source_rank, p.position,
       CASE WHEN p.position IS NULL THEN (SELECT errors FROM errs) END AS error
FROM user_requests r LEFT JOIN prec p ON p.user_key = lower(r."user")
