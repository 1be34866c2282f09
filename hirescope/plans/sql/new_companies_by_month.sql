SELECT CAST(date_trunc('month', first_posted) AS DATE) AS month_start, count(*) AS new_companies
FROM (SELECT company_name, min(date_posted) AS first_posted FROM postings
      WHERE company_name IS NOT NULL AND date_posted IS NOT NULL GROUP BY company_name)
GROUP BY ALL
