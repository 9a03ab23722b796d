WITH daily AS (
    SELECT "date", engine_id, data_source,
           sum(daily_active_user_count) AS daily_active_users, sum(search_count) AS search_count,
           sum(answer_count) AS answer_count, max(seats_purchased) AS seats_purchased, max(seats_claimed) AS seats_claimed
    FROM usage_export WHERE CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END >= DATE '2026-12-02'
    GROUP BY "date", engine_id, data_source
)
SELECT * FROM daily
