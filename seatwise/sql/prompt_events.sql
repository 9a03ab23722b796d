WITH flat AS (
    SELECT insert_id, "timestamp" AS ts, receive_timestamp, log_name, severity, json_payload,
           proto_payload.audit_log.service_name AS service_name,
           proto_payload.audit_log.method_name AS method_name,
           proto_payload.audit_log.authentication_info.principal_email AS email,
           proto_payload.audit_log.authentication_info.principal_subject AS subject
    FROM logs
),
prompts AS (
    SELECT insert_id, ts AS prompt_ts, prompt FROM (
        SELECT insert_id, ts, CASE WHEN json_valid(json_payload)
                 AND json_type(json_extract(json_payload, '$.request.query.parts[0].text')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(json_payload, '$.request.query.parts[0].text') END AS prompt
        FROM flat
        WHERE log_name = 'projects/larkfield-assist-prod/logs/assistengine.apis.example%2Fuser_activity'
    ) p
    WHERE prompt IS NOT NULL
)
SELECT insert_id, prompt_ts, prompt FROM prompts
