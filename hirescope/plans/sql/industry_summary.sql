SELECT company_industry,
       CAST(count(DISTINCT company_name) AS BIGINT) AS company_count,
       CAST(sum(job_posting_count) AS BIGINT) AS total_job_postings,
       coalesce(list_sort(list_distinct(list(company_name) FILTER (WHERE company_name IS NOT NULL))), []) AS companies
FROM profiles GROUP BY company_industry
