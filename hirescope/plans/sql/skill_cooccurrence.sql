WITH ps AS (SELECT DISTINCT _row_id, skill FROM joined WHERE skill IS NOT NULL)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM ps a JOIN ps b ON a._row_id = b._row_id AND a.skill < b.skill
GROUP BY ALL
