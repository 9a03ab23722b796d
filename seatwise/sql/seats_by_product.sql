WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
), assigned AS (
    SELECT DISTINCT source_rank, position, license_config, last_login_time
    FROM seats WHERE license_assignment_state = 'ASSIGNED'
), named AS (
    SELECT a.*,
           CASE WHEN a.license_config IS NULL OR a.license_config = '' THEN 'Assist Enterprise'
                WHEN t.display_name IS NOT NULL THEN t.display_name
                WHEN regexp_extract(a.license_config, '[^/]*$') = '' THEN 'Assist Enterprise'
                WHEN s.display_name IS NOT NULL THEN s.display_name
                ELSE array_to_string(list_transform(
                         regexp_extract_all(replace(replace(regexp_extract(a.license_config, '[^/]*$'), '-', ' '), '_', ' '), '(\pL+|\PL+)'),
                         lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')
           END AS license_type
    FROM assigned a
    LEFT JOIN license_configs lc ON lc.name = a.license_config
    LEFT JOIN tier_names t ON t.tier = lc.subscription_tier
    LEFT JOIN sku_names s ON s.sku = regexp_replace(lower(regexp_extract(a.license_config, '[^/]*$')), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
)
SELECT license_type,
       count(*) AS assigned_seats,
       count(*) FILTER (WHERE last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00') AS dormant_seats,
       count(*) FILTER (WHERE last_login_time IS NULL) AS never_used
FROM named
GROUP BY license_type
