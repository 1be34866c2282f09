SELECT company_industry, skill, count(DISTINCT _row_id) AS postings
FROM joined WHERE skill IS NOT NULL GROUP BY ALL
