SELECT CAST(date_trunc('month', date_posted) AS DATE) AS month_start,
       count(DISTINCT company_name) AS companies, count(*) AS postings
FROM postings GROUP BY ALL
