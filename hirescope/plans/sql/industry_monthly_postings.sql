SELECT company_industry, CAST(date_trunc('month', date_posted) AS DATE) AS month_start,
       count(*) AS postings, count(DISTINCT company_name) AS companies
FROM postings GROUP BY ALL
