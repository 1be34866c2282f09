WITH s AS (
  SELECT company_industry, count(DISTINCT company_name) AS company_count,
         CAST(sum(job_posting_count) AS BIGINT) AS total_job_postings
  FROM profiles WHERE company_industry IS NOT NULL GROUP BY company_industry)
SELECT company_industry, company_count, total_job_postings,
       CAST(dense_rank() OVER (ORDER BY company_count DESC) AS INTEGER) AS company_rank,
       CAST(dense_rank() OVER (ORDER BY total_job_postings DESC) AS INTEGER) AS posting_rank
FROM s
