SELECT parent_resource, user_principal, license_assignment_state, last_login_time
FROM licenses WHERE last_login_time IS NULL OR last_login_time < TIMESTAMPTZ '2026-11-17 00:00:00+00'
