WITH ps AS (SELECT DISTINCT _row_id, skill FROM joined WHERE skill IS NOT NULL),
n AS (SELECT count(DISTINCT _row_id) AS total FROM ps),
single AS (SELECT skill, count(*) AS postings FROM ps GROUP BY skill),
pairs AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
  FROM ps a JOIN ps b ON a._row_id = b._row_id AND a.skill < b.skill
  GROUP BY ALL
)
SELECT p.skill_a, p.skill_b, p.postings, sa.postings AS postings_a, sb.postings AS postings_b,
       CAST(p.postings AS DOUBLE) / CAST(n.total AS DOUBLE) AS support,
       CAST(p.postings * n.total AS DOUBLE) / CAST(sa.postings * sb.postings AS DOUBLE) AS lift
FROM pairs p
JOIN single sa ON sa.skill = p.skill_a
JOIN single sb ON sb.skill = p.skill_b
CROSS JOIN n
