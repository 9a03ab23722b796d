SELECT *, CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS usage_date
FROM usage_export
