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
)
SELECT g.user_key, g.seat_count, g.assigned_seats, g.stores,
       p.parent_resource AS precedence_parent, l.parent_resource AS last_listed_parent,
       (p.source_rank, p.position) <> (l.source_rank, l.position) AS rules_disagree
FROM (
    SELECT user_key, count(*) AS seat_count,
           count(*) FILTER (WHERE license_assignment_state = 'ASSIGNED') AS assigned_seats,
           list_sort(list(DISTINCT parent_resource)) AS stores
    FROM (SELECT DISTINCT lower(user_principal) AS user_key, source_rank, position, parent_resource, license_assignment_state FROM seats) d
    GROUP BY user_key HAVING count(*) >= 2
) g
JOIN prec p ON p.user_key = g.user_key
JOIN (
    SELECT * FROM (
        SELECT lower(user_principal) AS user_key, parent_resource, source_rank, position,
               row_number() OVER (PARTITION BY lower(user_principal) ORDER BY source_rank DESC, position DESC) AS rn
        FROM seats
    ) x WHERE rn = 1
) l ON l.user_key = g.user_key
