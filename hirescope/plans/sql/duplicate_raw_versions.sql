WITH rep AS (
  SELECT _row_id, count(*) AS copies, count(DISTINCT r) AS variants
  FROM (SELECT _row_id, r FROM raw_postings AS r) GROUP BY _row_id HAVING count(*) > 1)
SELECT rep._row_id, rep.copies, rep.variants = 1 AS identical,
       (SELECT count(*) FROM raw_skills s WHERE s._parent_row_id = rep._row_id) AS skill_rows
FROM rep
