WITH c AS (
  SELECT file_name, line_no,
         regexp_replace(line,
           '(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[dD][89a-fA-F][0-9a-fA-F]{2}',
           '\1', 'g') AS clean
  FROM feed_lines),
objs AS (
  SELECT file_name, line_no, CASE WHEN json_valid(clean) THEN json_extract(clean::JSON, '$.locations_raw') END AS v
  FROM c WHERE (CASE WHEN json_valid(clean) THEN json_type(clean::JSON) END) = 'OBJECT'),
lists AS (
  SELECT file_name, line_no,
    CASE WHEN json_type(v) = 'ARRAY' THEN v
         WHEN json_type(v) = 'VARCHAR' AND json_valid(json_extract_string(v, '$'))
           THEN json_extract_string(v, '$')::JSON END AS l
  FROM objs)
SELECT file_name, line_no,
  CASE WHEN json_type(l) = 'ARRAY' AND json_type(l, '$[0].address.addressLocality') = 'VARCHAR'
       THEN json_extract_string(l, '$[0].address.addressLocality') END AS location_city
FROM lists
