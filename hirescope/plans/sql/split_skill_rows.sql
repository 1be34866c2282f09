WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(line,
           '(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[dD][89a-fA-F][0-9a-fA-F]{2}',
           '\1', 'g') AS clean
  FROM feed_lines),
objs AS (
  SELECT file_name, line_no, CASE WHEN json_valid(clean) THEN json_extract(clean::JSON, '$.ai_key_skills') END AS skills
  FROM c WHERE (CASE WHEN json_valid(clean) THEN json_type(clean::JSON) END) = 'OBJECT'),
lists AS (SELECT * FROM objs WHERE json_type(skills) = 'ARRAY' AND json_array_length(skills) > 0)
SELECT file_name, line_no, CAST(i AS INTEGER) AS position,
       json_extract_string(skills, '$[' || i || ']') AS skill
FROM lists, LATERAL (SELECT unnest(range(CAST(json_array_length(skills) AS BIGINT))) AS i)
