SELECT source_rank, position,
       strftime(last_login_time, '%m-%d-%Y') AS mdy,
       strftime(last_login_time, '%m-%d-%Y %H:%M:%S') || ' UTC' AS mdy_time,
       strftime(last_login_time, '%Y-%m-%d') AS iso_date,
       CASE WHEN epoch_us(last_login_time) % 1000000 = 0
            THEN strftime(last_login_time, '%Y-%m-%dT%H:%M:%S+00:00')
            ELSE strftime(last_login_time, '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS iso_instant
FROM licenses
