WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
)
SELECT user_principal AS "user", coalesce(CASE WHEN epoch_us(last_login_time) % 1000000 = 0
                        THEN strftime(last_login_time, '%Y-%m-%dT%H:%M:%S+00:00')
                        ELSE strftime(last_login_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') END, 'never') AS last_activity, parent_resource
FROM seats WHERE license_assignment_state = 'ASSIGNED'
  AND (last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00')
