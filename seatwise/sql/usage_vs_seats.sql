WITH used AS (
    SELECT CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS "date",
           sum(daily_active_user_count) AS daily_active_users, sum(search_count) AS search_count, sum(answer_count) AS answer_count,
           max(seats_purchased) AS seats_purchased, max(seats_claimed) AS seats_claimed
    FROM usage_export GROUP BY 1
),
seats AS (
    SELECT DISTINCT snapshot_date AS "date", parent_resource, user_principal, license_assignment_state AS state, last_login_time AS login
    FROM seat_snapshots
),
listed AS (
    SELECT "date", count(*) FILTER (state = 'ASSIGNED') AS assigned_seats,
           count(*) FILTER (state = 'ASSIGNED' AND (login IS NULL OR login < CAST("date" - 44 AS TIMESTAMPTZ))) AS dormant_seats
    FROM seats GROUP BY "date"
)
SELECT "date", daily_active_users, search_count, answer_count, seats_purchased, seats_claimed, assigned_seats, dormant_seats
FROM (SELECT * FROM used WHERE "date" IS NOT NULL) u FULL JOIN listed USING ("date")
