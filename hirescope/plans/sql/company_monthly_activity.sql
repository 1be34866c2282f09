WITH per AS (
  SELECT company_name, CAST(date_trunc('month', date_posted) AS DATE) AS month_start, count(*) AS postings
  FROM postings GROUP BY ALL)
SELECT company_name, month_start, postings,
       CAST(postings AS DOUBLE) / sum(postings) OVER (PARTITION BY month_start) AS share
FROM per QUALIFY company_name IS NOT NULL
