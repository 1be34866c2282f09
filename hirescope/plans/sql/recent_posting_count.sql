SELECT s.search_id,
       count(p._row_id) AS job_count
FROM search_profiles s
LEFT JOIN postings p
  ON p.date_posted > timezone('UTC', s.as_of) - to_days(s.lookback_days)
 AND p.date_posted <= timezone('UTC', s.as_of)
GROUP BY s.search_id
