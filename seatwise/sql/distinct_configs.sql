WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
)
SELECT DISTINCT license_config FROM seats WHERE license_config IS NOT NULL AND license_config <> ''
