WITH c AS (
  SELECT file_name, extracted_at,
         regexp_replace(body,
           '(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[dD][89a-fA-F][0-9a-fA-F]{2}',
           '\1', 'g') AS body
  FROM landed_responses),
arrays AS (SELECT * FROM c WHERE (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'ARRAY'),
el AS (SELECT file_name, extracted_at, unnest(json_extract(body::JSON, '$[*]')) AS e FROM arrays),
ids AS (SELECT file_name, extracted_at, json_extract_string(e, '$.id') AS id FROM el)
SELECT id, timezone('UTC', min(extracted_at)) AS first_extracted_at,
       count(DISTINCT file_name) AS files, count(*) AS objects
FROM ids
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM raw_postings WHERE id IS NOT NULL)
GROUP BY id
