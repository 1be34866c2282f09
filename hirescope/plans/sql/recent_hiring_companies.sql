SELECT s.search_id, p.company_name, count(*) AS postings
FROM search_profiles s
JOIN postings p
  ON p.date_posted > timezone('UTC', s.as_of) - to_days(s.lookback_days)
 AND p.date_posted <= timezone('UTC', s.as_of)
WHERE p.company_name IS NOT NULL
GROUP BY ALL
