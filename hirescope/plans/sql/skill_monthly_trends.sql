WITH m AS (
  SELECT skill, CAST(date_trunc('month', date_posted) AS DATE) AS month_start, count(DISTINCT _row_id) AS postings
  FROM joined WHERE skill IS NOT NULL AND date_posted IS NOT NULL GROUP BY ALL)
SELECT skill, month_start, postings, prev_postings,
       CAST(postings - prev_postings AS DOUBLE) / prev_postings * 100 AS pct_change
FROM (SELECT *, lag(postings) OVER (PARTITION BY skill ORDER BY month_start) AS prev_postings FROM m)
