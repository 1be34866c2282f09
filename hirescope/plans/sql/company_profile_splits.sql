SELECT company_name, count(*) AS profiles,
  count(DISTINCT company_followers) + max(CASE WHEN company_followers IS NULL THEN 1 ELSE 0 END) AS followers_values,
  count(DISTINCT company_size) + max(CASE WHEN company_size IS NULL THEN 1 ELSE 0 END) AS size_values,
  count(DISTINCT company_industry) + max(CASE WHEN company_industry IS NULL THEN 1 ELSE 0 END) AS industry_values,
  count(DISTINCT company_url) + max(CASE WHEN company_url IS NULL THEN 1 ELSE 0 END) AS url_values
FROM profiles WHERE company_name IS NOT NULL
GROUP BY company_name HAVING count(*) > 1
