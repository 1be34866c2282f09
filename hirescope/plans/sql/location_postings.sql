SELECT job_location, count(*) AS postings, count(DISTINCT company_name) AS companies
FROM postings GROUP BY ALL
