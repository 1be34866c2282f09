SELECT 'job_id' AS column_name, count(*) FILTER (WHERE job_id IS NULL) AS failures FROM postings
UNION ALL SELECT '_row_id', count(*) FILTER (WHERE _row_id IS NULL) FROM postings
UNION ALL SELECT 'skill', count(*) FILTER (WHERE skill IS NULL) FROM skills
