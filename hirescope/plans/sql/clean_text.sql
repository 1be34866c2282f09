SELECT file_name, line_no,
       regexp_replace(line,
         '(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[dD][89a-fA-F][0-9a-fA-F]{2}',
         '\1', 'g') AS line
FROM feed_lines
