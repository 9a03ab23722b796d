WITH errs AS (
    SELECT string_agg(error, ' | ' ORDER BY source_rank) AS errors, count(*) AS error_count FROM source_errors
)
SELECT errors, error_count FROM errs
