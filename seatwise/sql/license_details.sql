WITH seats AS (
    SELECT l.* FROM licenses l
    WHERE l.source_rank IN (SELECT source_rank FROM subscriptions)
      AND l.source_rank NOT IN (SELECT source_rank FROM source_errors)
),
license_type_of AS (
    SELECT c.license_config,
           CASE WHEN c.license_config IS NULL OR c.license_config = '' THEN 'Assist Enterprise'
                WHEN t.display_name IS NOT NULL THEN t.display_name
                WHEN c.rid = '' THEN 'Assist Enterprise'
                WHEN s.display_name IS NOT NULL THEN s.display_name
                ELSE array_to_string(list_transform(regexp_extract_all(replace(replace(c.rid, '-', ' '), '_', ' '), '(\pL+|\PL+)'), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')
           END AS license_type
    FROM (SELECT DISTINCT license_config, regexp_extract(coalesce(license_config, ''), '[^/]*$') AS rid FROM licenses) c
    LEFT JOIN license_configs lc ON lc.name = c.license_config
    LEFT JOIN tier_names t ON t.tier = lc.subscription_tier
    LEFT JOIN sku_names s ON s.sku = regexp_replace(lower(c.rid), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
details AS (
    SELECT d.user_key,
           coalesce(strftime(d.create_time, '%m-%d-%Y'), 'N/A') AS assigned_date,
           lt.license_type
    FROM (
        SELECT lower(user_principal) AS user_key, create_time, license_config,
               row_number() OVER (PARTITION BY lower(user_principal) ORDER BY source_rank DESC, position DESC) AS rn
        FROM seats
    ) d
    JOIN license_type_of lt ON lt.license_config IS NOT DISTINCT FROM d.license_config
    WHERE d.rn = 1
)
SELECT user_key, assigned_date, license_type FROM details
