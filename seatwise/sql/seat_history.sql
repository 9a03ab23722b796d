WITH days AS (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM seat_snapshots)),
listed AS (
    SELECT DISTINCT parent_resource, user_principal, license_assignment_state AS state, snapshot_date, n
    FROM seat_snapshots JOIN days USING (snapshot_date)
),
marked AS (
    SELECT *, CASE WHEN lag(n) OVER seat = n - 1 AND lag(state) OVER seat IS NOT DISTINCT FROM state THEN 0 ELSE 1 END AS starts
    FROM listed WINDOW seat AS (PARTITION BY parent_resource, user_principal ORDER BY n)
),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY parent_resource, user_principal ORDER BY n) AS period FROM marked)
SELECT parent_resource, user_principal, state AS license_assignment_state, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM seat_snapshots) AS is_current
FROM periods GROUP BY parent_resource, user_principal, state, period
