SELECT count(DISTINCT company_name) AS company_count FROM postings
