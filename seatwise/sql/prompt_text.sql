SELECT insert_id, CASE WHEN json_valid(json_payload)
                 AND json_type(json_extract(json_payload, '$.request.query.parts[0].text')) NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(json_payload, '$.request.query.parts[0].text') END AS prompt
FROM logs WHERE json_payload IS NOT NULL
