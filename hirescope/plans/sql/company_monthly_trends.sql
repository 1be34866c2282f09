WITH m AS (
  SELECT company_name, CAST(date_trunc('month', date_posted) AS DATE) AS month_start, count(*) AS postings
  FROM postings WHERE company_name IS NOT NULL AND date_posted IS NOT NULL GROUP BY ALL)
SELECT company_name, month_start, postings, prev_postings,
       CAST(postings - prev_postings AS DOUBLE) / prev_postings * 100 AS pct_change
FROM (SELECT *, lag(postings) OVER (PARTITION BY company_name ORDER BY month_start) AS prev_postings FROM m)
