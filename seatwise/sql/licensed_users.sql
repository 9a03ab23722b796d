WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
)
SELECT user_principal AS "user", license_assignment_state AS state,
       coalesce(strftime(create_time, '%m-%d-%Y'), 'N/A') AS assigned_date,
       coalesce(strftime(last_login_time, '%m-%d-%Y'), 'N/A') AS last_used_date, parent_resource
FROM seats WHERE license_assignment_state = 'ASSIGNED'
