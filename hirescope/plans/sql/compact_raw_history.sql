SELECT _load_id, CAST(sum(p) AS BIGINT) AS posting_rows, CAST(sum(s) AS BIGINT) AS skill_rows
FROM (
  SELECT _load_id, 1 AS p, 0 AS s FROM (SELECT DISTINCT * FROM raw_postings)
  UNION ALL SELECT _load_id, 0, 1 FROM (SELECT DISTINCT * FROM raw_skills))
GROUP BY _load_id
