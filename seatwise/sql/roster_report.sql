WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
)
SELECT row_number() OVER (ORDER BY last_login_time DESC NULLS LAST, user_principal ASC, parent_resource ASC, position ASC) AS rank,
       user_principal AS "user", license_assignment_state AS state,
       coalesce(strftime(create_time, '%m-%d-%Y'), '—') AS assigned_date,
       coalesce(strftime(last_login_time, '%m-%d-%Y'), '—') AS last_used_date, parent_resource,
       count(*) OVER () AS total_seats
FROM seats WHERE license_assignment_state = 'ASSIGNED'
