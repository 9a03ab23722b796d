SELECT s.source_rank, s.parent_resource, e.source_rank IS NULL AS readable,
       CASE WHEN e.source_rank IS NULL THEN coalesce(c.assigned_seats, 0) END AS assigned_seats,
       CASE WHEN e.source_rank IS NULL THEN coalesce(c.dormant_seats, 0) END AS dormant_seats,
       CASE WHEN e.source_rank IS NULL THEN coalesce(c.never_used, 0) END AS never_used
FROM subscriptions s
LEFT JOIN source_errors e ON e.source_rank = s.source_rank
LEFT JOIN (
    SELECT source_rank,
           count(*) FILTER (WHERE license_assignment_state = 'ASSIGNED') AS assigned_seats,
           count(*) FILTER (WHERE license_assignment_state = 'ASSIGNED'
                            AND (last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00')) AS dormant_seats,
           count(*) FILTER (WHERE license_assignment_state = 'ASSIGNED' AND last_login_time IS NULL) AS never_used
    FROM (SELECT DISTINCT source_rank, position, license_assignment_state, last_login_time FROM licenses) d
    GROUP BY source_rank
) c ON c.source_rank = s.source_rank
