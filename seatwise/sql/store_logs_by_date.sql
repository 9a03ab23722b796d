SELECT *, CAST("timestamp" AS DATE) AS log_date FROM logs
