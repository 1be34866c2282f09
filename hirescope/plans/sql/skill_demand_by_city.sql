SELECT p.job_location, s.skill, count(DISTINCT p._row_id) AS postings
FROM postings p JOIN skills s ON p._row_id = s._parent_row_id
WHERE s.skill IS NOT NULL
GROUP BY ALL
