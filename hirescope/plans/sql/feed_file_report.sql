WITH c AS (
  SELECT file_name, extracted_at,
         regexp_replace(body,
           '(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[dD][89a-fA-F][0-9a-fA-F]{2}',
           '\1', 'g') AS body
  FROM landed_responses),
t AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS kind FROM c)
SELECT file_name, timezone('UTC', extracted_at) AS extracted_at,
       CASE WHEN kind = 'ARRAY' AND json_array_length(body::JSON) > 0 THEN 'loaded'
            WHEN kind = 'ARRAY' THEN 'empty' ELSE 'rejected' END AS status,
       CASE WHEN kind = 'ARRAY' THEN json_array_length(body::JSON) ELSE 0 END AS records,
       CASE WHEN kind = 'OBJECT' AND json_type(body::JSON, '$.message') = 'VARCHAR'
            THEN json_extract_string(body::JSON, '$.message') END AS message
FROM t
