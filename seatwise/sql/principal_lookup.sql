SELECT r.request_id, 'logs' AS source, l.insert_id AS row_id
FROM user_requests r JOIN logs l ON l.proto_payload.audit_log.authentication_info.principal_email = r."user"
UNION ALL
SELECT r.request_id, 'licenses' AS source, CAST(s.source_rank AS VARCHAR) || ':' || CAST(s.position AS VARCHAR) AS row_id
FROM user_requests r JOIN licenses s ON lower(s.user_principal) = lower(r."user")
