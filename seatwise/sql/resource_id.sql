SELECT license_config, CASE WHEN license_config IS NULL THEN NULL ELSE regexp_extract(license_config, '[^/]*$') END AS resource_id
FROM (SELECT DISTINCT license_config FROM licenses) c
