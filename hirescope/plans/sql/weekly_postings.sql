SELECT CAST(date_trunc('week', CAST(date_posted AS DATE)) AS DATE) AS week_start,
       count(*) AS postings, count(DISTINCT company_name) AS companies
FROM postings GROUP BY ALL
