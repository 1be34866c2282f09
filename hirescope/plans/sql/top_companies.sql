SELECT CAST(row_number() OVER (ORDER BY job_posting_count DESC, company_name ASC) AS INTEGER) AS rank,
       company_name, job_posting_count
FROM (SELECT company_name, CAST(sum(job_posting_count) AS BIGINT) AS job_posting_count
      FROM profiles WHERE company_name IS NOT NULL GROUP BY company_name)
ORDER BY job_posting_count DESC, company_name ASC
LIMIT 10
