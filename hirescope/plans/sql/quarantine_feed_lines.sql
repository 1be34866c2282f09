WITH c AS (
  SELECT file_name, line_no, line,
         regexp_replace(line,
           '(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[dD][89a-fA-F][0-9a-fA-F]{2}',
           '\1', 'g') AS clean
  FROM feed_lines)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line, '\s*') THEN 'empty' ELSE 'malformed' END AS reason, line
FROM c
WHERE regexp_full_match(line, '\s*')
   OR coalesce((CASE WHEN json_valid(clean) THEN json_type(clean::JSON) END) = 'OBJECT', false) = false
