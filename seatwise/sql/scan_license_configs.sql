SELECT c.name, c.subscription_tier, t.display_name AS tier_display_name
FROM license_configs c LEFT JOIN tier_names t ON t.tier = c.subscription_tier
