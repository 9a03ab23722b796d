SELECT c.rid AS resource_id,
       CASE WHEN c.rid = '' THEN 'Assist Enterprise'
            WHEN s.display_name IS NOT NULL THEN s.display_name
            ELSE array_to_string(list_transform(regexp_extract_all(replace(replace(c.rid, '-', ' '), '_', ' '), '(\pL+|\PL+)'), lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS display_name
FROM (SELECT DISTINCT regexp_extract(coalesce(license_config, ''), '[^/]*$') AS rid FROM licenses) c
LEFT JOIN sku_names s ON s.sku = regexp_replace(lower(c.rid), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
