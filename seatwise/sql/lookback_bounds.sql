SELECT insert_id,
       CAST("timestamp" AS DATE) AS event_date,
       CAST("timestamp" AS DATE) >= DATE '2026-11-17' AS active_by_date,
       "timestamp" >= TIMESTAMPTZ '2026-11-17 00:00:00+00' AS active_by_instant,
       "timestamp" BETWEEN TIMESTAMPTZ '2026-12-30 21:00:00+00' AND TIMESTAMPTZ '2026-12-31 21:00:00+00' AS in_audit_window
FROM logs
WHERE "timestamp" IS NOT NULL
