WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
)
SELECT user_key, parent_resource, source_rank, position, license_assignment_state, create_time, license_config FROM (
    SELECT lower(user_principal) AS user_key, *,
           row_number() OVER (PARTITION BY lower(user_principal) ORDER BY source_rank DESC, position DESC) AS rn
    FROM seats
) x WHERE rn = 1
