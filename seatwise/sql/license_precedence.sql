WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
),
prec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT lower(user_principal) AS user_key, parent_resource, source_rank, position,
               license_assignment_state, create_time, last_login_time,
               coalesce(license_assignment_state = 'ASSIGNED', false) AS has_license,
               row_number() OVER (PARTITION BY lower(user_principal)
                   ORDER BY CASE WHEN license_assignment_state = 'ASSIGNED' THEN 0 ELSE 1 END,
                            CASE WHEN license_assignment_state = 'ASSIGNED' THEN source_rank END ASC,
                            CASE WHEN license_assignment_state = 'ASSIGNED' THEN position END ASC,
                            source_rank DESC, position DESC) AS rn
        FROM seats
    ) x WHERE rn = 1
)
SELECT user_key, parent_resource, source_rank, position, license_assignment_state, create_time, last_login_time, has_license
FROM prec
